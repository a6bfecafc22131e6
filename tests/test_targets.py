import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgewise.operators.calendar import carried_forward
from lodgewise.operators.merging import join_coalesced
from lodgewise.plans import targets as T
from tests.oracle import assert_same, duck_query


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_required_rate_matches_sql(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    assert_same(T.required_rate_to_target(spark, root), duck_query(root, T.REQUIRED_RATE_SQL), key=["community_skey", "week_begin"])


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """One property per case: open beds, a target already exceeded, nothing entered, a missing revenue target."""
    root = str(tmp_path_factory.mktemp("targets"))
    monday, later = dt.date(2024, 3, 4), dt.datetime(2024, 3, 9)
    write(spark, root, "communities", [(k, f"p{k}") for k in range(1, 5)], "community_skey bigint, property_cd string")
    days = [(1, 10, 100, 40, 20_000.0, 800.0), (1, 11, 0, 0, 0.0, 900.0), (2, 20, 50, 49, 45_000.0, None), (3, 30, 10, 1, 1.0, 1.0),
            (4, 40, 10, 1, 1.0, 1.0)]
    write(spark, root, "daily_leasing", [(c, f, monday, b, n, s, a, later) for c, f, b, n, s, a in days],
          "community_skey bigint, floorplan_skey bigint, snapshot_date date, rentable_bed_cnt int, net_preleased_beds int, "
          "signed_rent_total double, asking_rent double, loaded_at timestamp")
    # The first property's figures were entered again, and a later year's do not count.
    entries = [(1, "p1", "2023/2024", 0.5, 1.0, dt.datetime(2023, 6, 1)), (2, "p1", "2023/2024", 0.9, 70_000.0, dt.datetime(2023, 9, 1)),
               (3, "p1", "2024/2025", 0.1, 1.0, dt.datetime(2024, 6, 1)), (4, "p2", "2023/2024", 0.9, 40_000.0, dt.datetime(2023, 6, 1)),
               (5, "p4", "2023/2024", 0.9, None, dt.datetime(2023, 6, 1))]
    write(spark, root, "property_entries", [(*e[:3], None, None, None, *e[3:]) for e in entries],
          "entry_id bigint, external_id string, academic_year string, fall_enrolment int, new_supply_beds int, budgeted_rate double, "
          "target_occupancy double, target_rent_revenue double, entered_at timestamp")
    lines = [("p1", 1, "Rent - Potential", 600.0), ("p1", 1, "Rent - Potential", 400.0), ("p1", 1, "Rent - Vacancy", -100.0),
             ("p1", 1, "Rent - Concessions", -20.0), ("p1", 1, "Payroll", -500.0), ("p1", 3, "Rent - Potential", 0.0),
             ("p1", 3, "Rent - Vacancy", -10.0), ("p2", 1, "Rent - Potential", 500.0), ("p2", 1, "Rent - Vacancy", None)]
    write(spark, root, "budget_lines", [(p, dt.date(2024, m, 1), a, x) for p, m, a, x in lines],
          "external_id string, post_month_date date, gl_account_name string, budget_amount double")
    return root


def test_restated_exceeded_and_missing_targets(spark, made_up):
    got = {r["community_skey"]: r for r in T.required_rate_to_target(spark, made_up).collect()}
    assert set(got) == {1, 2, 4}
    r = got[1]
    assert (r["beds_to_lease"], r["revenue_to_sign"], r["required_rate"], r["asking_rate"]) == (50.0, 50_000.0, 1000.0, 800.0)
    assert r["rate_gap"] == 200.0 and r["weeks_left"] == 21
    assert (got[2]["beds_to_lease"], got[2]["revenue_to_sign"], got[2]["required_rate"]) == (0.0, -5_000.0, None)
    assert got[4]["revenue_to_sign"] is None and got[4]["required_rate"] is None


def test_budgeted_occupancy(spark, made_up):
    got = {(r["property_cd"], r["month_start"].month): (r["budgeted_occupancy"], r["budgeted_concessions"])
           for r in T.monthly_budgets(spark, made_up).collect()}
    assert got == {("p1", 1): (0.9, -20.0), ("p1", 3): (None, 0.0), ("p2", 1): (1.0, 0.0)}


def test_snapshots_are_carried_to_the_next_one_within_the_year(spark):
    rows = [(1, dt.date(2024, 7, 28), 5), (1, dt.date(2024, 8, 3), 1), (2, dt.date(2024, 7, 30), 7)]
    got = carried_forward(spark.createDataFrame(rows, "s int, day date, v int"), "s", "day", F.lit(dt.date(2024, 8, 5))).collect()
    assert sorted((r["s"], r["day"].day, r["v"], r["is_carried"]) for r in got) == [
        (1, 3, 1, False), (1, 4, 1, True), (1, 5, 1, True), (1, 28, 5, False), (1, 29, 5, True), (1, 30, 5, True), (1, 31, 5, True),
        (2, 30, 7, False), (2, 31, 7, True)]


def test_shared_columns_are_merged(spark):
    a = spark.createDataFrame([(1, 5, "a"), (2, None, "b")], "k int, v int, x string")
    b = spark.createDataFrame([(2, 7.5, 1), (3, 8.0, 2)], "k int, v double, y int")
    got = join_coalesced(a, b, ["k"])
    assert got.columns == ["k", "v", "x", "y"] and dict(got.dtypes)["v"] == "double"
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5.0, "a", None), (2, 7.5, "b", 1), (3, 8.0, None, 2)]

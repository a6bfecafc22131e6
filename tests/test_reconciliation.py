import datetime as dt

import pytest
from lodgewise.plans import reconciliation as R
from tests.oracle import assert_same, duck_query


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_source_reconciliation_matches_sql(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    assert_same(R.leasing_source_reconciliation(spark, root), duck_query(root, R.SOURCE_RECONCILIATION_SQL), key=["floorplan_skey", "first_date"])


def test_runs_of_made_up_feeds(spark, tmp_path):
    loaded = dt.datetime(2024, 2, 1)
    daily = [(1, 1, 5, 9), (1, 2, 5, 9), (1, 3, 4, 12), (1, 4, 4, 11), (1, 9, 4, 1), (1, 9, 4, 1)]
    signed = [(1, 1, 5, 10), (1, 3, 4, 10), (1, 4, 4, 10), (1, 8, 4, 10), (1, 9, 7, 10)]
    for name, rows, cols in (("daily_leasing", daily, ("new_lease_beds", "net_preleased_beds")), ("signed_rents", signed, ("new_leases", "gross_preleased_beds"))):
        spark.createDataFrame([(f, dt.date(2024, 1, d), loaded, a, b) for f, d, a, b in rows],
                              f"floorplan_skey bigint, snapshot_date date, loaded_at timestamp, {cols[0]} int, {cols[1]} int").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    got = sorted((r["first_date"].day, r["last_date"].day, r["issue"], r["days"], r["max_difference"])
                 for r in R.leasing_source_reconciliation(spark, str(tmp_path)).collect())
    assert got == [(2, 2, "missing in signed_rents", 1, None), (3, 4, "net above gross", 2, 2), (5, 7, "missing in both", 3, None),
                   (8, 8, "missing in daily_leasing", 1, None), (9, 9, "new leases differ", 1, 3)]

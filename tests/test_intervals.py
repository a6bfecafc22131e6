import pandas as pd
import pytest

from lodgewise.plans import intervals as I
from tests.oracle import assert_same, duck_query


def test_ingest_matches_sql(spark, sf):
    assert_same(I.lease_interval_ingest(spark, sf), duck_query(sf, I.LEASE_INTERVAL_INGEST_SQL))


def test_ingest_odd_rows(spark, odd):
    got = I.lease_interval_ingest(spark, odd)
    assert_same(got, duck_query(odd, I.LEASE_INTERVAL_INGEST_SQL))
    clean, quarantine = I.clean_and_quarantine_paths(spark, odd)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(quarantine).count() if got.filter("quarantined").count() else 0
    assert n_clean + n_bad == duck_query(odd, "SELECT count(*) AS n FROM lease_intervals").n[0]


def test_ingest_reasons_in_order(spark):
    # Made-up loads: one per failure kind, plus a row failing two checks.
    cols = ["lease_interval_id", "loaded_at", "community_skey", *I.LEASE_FLAGS]
    for m in I.MILESTONES:
        cols += [f"{m}_date_key", f"{m}_tod_key"]
    base = {c: None for c in cols}
    good = dict(base, lease_interval_id=1, loaded_at=pd.Timestamp("2024-01-01"), community_skey=10,
                new_lease_ind=True, renewal_lease_ind=False, transfer_lease_ind=False, month_to_month_lease_ind=False)
    for m in I.MILESTONES:
        good[f"{m}_date_key"] = 99991231
        good[f"{m}_tod_key"] = 0
    rows = [good,
            dict(good, lease_interval_id=2, guest_card_date_key=20230230),
            dict(good, lease_interval_id=3, tour_tod_key=86400),
            dict(good, lease_interval_id=4, community_skey=99),
            dict(good, lease_interval_id=5, new_lease_ind=False),
            dict(good, lease_interval_id=6, guest_card_date_key=20241301, community_skey=99),
            dict(good, lease_interval_id=7, guest_card_date_key=20240229, guest_card_tod_key=86399)]
    raw = spark.createDataFrame(pd.DataFrame(rows)[cols])
    comm = spark.createDataFrame([(10,)], "community_skey long")
    got = {r.lease_interval_id: r.reason for r in I.validate_intervals(raw, comm).collect()}
    assert got == {1: None, 2: "bad_date", 3: "bad_time", 4: "unknown_community", 5: "no_lease_type",
                   6: "bad_date", 7: None}


@pytest.mark.parametrize("root", ["sf", "odd"])
def test_category_profile(spark, root, request):
    d = request.getfixturevalue(root)
    assert_same(I.category_profile(spark, d), duck_query(d, I.CATEGORY_PROFILE_SQL), key=["column", "value"])


@pytest.mark.parametrize("root", ["sf", "odd"])
def test_category_encoding(spark, root, request):
    d = request.getfixturevalue(root)
    assert_same(I.category_encoding(spark, d), duck_query(d, I.CATEGORY_ENCODING_SQL), key=["lease_interval_id"])


@pytest.mark.parametrize("root", ["sf", "odd"])
def test_approx_distinct_within_tolerance(spark, root, request):
    d = request.getfixturevalue(root)
    got = I.approx_distinct_residents(spark, d).toPandas().set_index("community_skey").residents
    exact = duck_query(d, I.APPROX_DISTINCT_RESIDENTS_EXACT_SQL).set_index("community_skey").residents
    assert set(got.index) == set(exact.index)
    assert ((got - exact).abs() <= 0.05 * exact).all()

from lodgewise.plans.lifecycle import LEAD_LIFECYCLE_SQL, lead_lifecycle
from tests.oracle import assert_same, duck_query


def test_lead_lifecycle_matches_sql(spark, sf):
    got = lead_lifecycle(spark, sf)
    assert_same(got, duck_query(sf, LEAD_LIFECYCLE_SQL), key=["lease_interval_id"])


def test_lead_lifecycle_odd_rows(spark, odd):
    got = lead_lifecycle(spark, odd)
    assert_same(got, duck_query(odd, LEAD_LIFECYCLE_SQL), key=["lease_interval_id"])

import numpy as np
import pytest

from lodgewise.plans import leasing as L
from tests.oracle import assert_same, duck_query

CASES = [
    ("daily_leasing_latest", L.daily_leasing_latest, L.DAILY_LEASING_LATEST_SQL, ["floorplan_skey", "snapshot_date"]),
    ("lead_mgmt_rollup", L.lead_mgmt_rollup, L.LEAD_MGMT_ROLLUP_SQL, ["snapshot_date", "floorplan_skey"]),
    ("funnel_trailing_windows", L.funnel_trailing_windows, L.FUNNEL_TRAILING_WINDOWS_SQL,
     ["floorplan_skey", "date"]),
    ("daily_flow_from_cumulative", L.daily_flow_from_cumulative, L.DAILY_FLOW_FROM_CUMULATIVE_SQL,
     ["floorplan_skey", "snapshot_date"]),
    ("prior_year_match", L.prior_year_match, L.PRIOR_YEAR_MATCH_SQL, ["community_skey", "date"]),
    ("status_change_tracking", L.status_change_tracking, L.STATUS_CHANGE_TRACKING_SQL,
     ["community_skey", "week_end"]),
    ("weekly_normalised", L.weekly_normalised, L.WEEKLY_NORMALISED_SQL, ["floorplan_skey", "week_begin"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, fn, sql, key):
    assert_same(fn(spark, sf), duck_query(sf, sql), key=key)


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd, name, fn, sql, key):
    assert_same(fn(spark, odd), duck_query(odd, sql), key=key)


def test_table_profile_against_exact(spark, odd):
    got = L.table_profile(spark, odd).toPandas().set_index("column")
    raw = duck_query(odd, "SELECT * FROM daily_leasing")
    numeric = [c for c in raw.columns if raw[c].dtype.kind in "iuf"]
    assert sorted(got.index) == sorted(numeric)
    for c in numeric:
        x = raw[c].dropna().astype(float).to_numpy()
        r = got.loc[c]
        assert r["count"] == len(x) and r["nulls"] == raw[c].isna().sum()
        assert np.isclose(r["mean"], x.mean()) and np.isclose(r["sd"], x.std(ddof=1))
        assert r["min"] == x.min() and r["max"] == x.max()
        xs = np.sort(x)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            lo = np.searchsorted(xs, r[col], "left")
            hi = np.searchsorted(xs, r[col], "right")
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_feature_correlation_against_numpy(spark, sf):
    got = L.feature_correlation(spark, sf).toPandas()
    d = duck_query(sf, f"SELECT * FROM {L._LATEST_DL} x").dropna(subset=L.CORRELATION_FEATURES)
    x = d[L.CORRELATION_FEATURES].astype(float).to_numpy()
    c = np.corrcoef(x, rowvar=False)
    assert len(got) == 36
    for r in got.itertuples():
        i, j = L.CORRELATION_FEATURES.index(r.a), L.CORRELATION_FEATURES.index(r.b)
        assert np.isclose(r.corr, c[i, j], atol=1e-9)
        if i == j:
            others = np.delete(x, i, axis=1)
            design = np.column_stack([np.ones(len(x)), others])
            beta, *_ = np.linalg.lstsq(design, x[:, i], rcond=None)
            resid = x[:, i] - design @ beta
            r2 = 1 - (resid @ resid) / ((x[:, i] - x[:, i].mean()) @ (x[:, i] - x[:, i].mean()))
            assert np.isclose(r.vif, 1 / (1 - r2), rtol=1e-6)
        else:
            assert r.vif is None or np.isnan(r.vif)

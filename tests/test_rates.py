"""Rate reports checked against brute-force pandas over the same tables."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from lodgewise.plans import rates as RT


def _latest_daily(root: str) -> pd.DataFrame:
    d = pd.read_parquet(os.path.join(root, "daily_leasing.parquet"))
    d = d.sort_values("loaded_at").groupby(["floorplan_skey", "snapshot_date"], as_index=False).tail(1)
    d["snapshot_date"] = pd.to_datetime(d["snapshot_date"])
    return d


def _ay(ts: pd.Series) -> pd.Series:
    return ts.dt.year - (ts.dt.month < 8).astype(int)


def _every_day(d: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Each floorplan on every day from its first snapshot on, with the last known values of the academic year."""
    parts = []
    for _, f in d.groupby("floorplan_skey"):
        days = pd.date_range(f["snapshot_date"].min(), d["snapshot_date"].max(), name="snapshot_date")
        f = f.set_index("snapshot_date")[["floorplan_skey", "community_skey", *columns]].reindex(days)
        parts.append(f.groupby(_ay(days.to_series())).ffill().dropna(subset=["floorplan_skey"]).reset_index())
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_weekly_model_sundays_and_weekly_leases(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    got = RT.weekly_leasing_model(spark, root).toPandas()
    assert not got.duplicated(["community_skey", "date"]).any()
    dates = pd.to_datetime(got["date"])
    assert (dates.dt.dayofweek == 6).all()
    assert (pd.to_datetime(got["date"]) < pd.Timestamp("2023-08-01")).any()  # the first snapshots are not cut off

    d = _latest_daily(root)
    d = _every_day(d, ["net_preleased_beds"])
    c = d.groupby(["community_skey", "snapshot_date"], as_index=False)["net_preleased_beds"].sum()
    prev = c.assign(snapshot_date=c["snapshot_date"] + pd.Timedelta(days=7)).rename(
        columns={"net_preleased_beds": "prev"})
    c = c.merge(prev, on=["community_skey", "snapshot_date"], how="left")
    same = _ay(c["snapshot_date"] - pd.Timedelta(days=7)) == _ay(c["snapshot_date"])
    c["want"] = np.where(same, c["net_preleased_beds"] - c["prev"], c["net_preleased_beds"])
    m = got.assign(snapshot_date=dates).merge(c, on=["community_skey", "snapshot_date"], how="left")
    assert len(m) == len(got)
    both = m["want"].notna()
    assert m["weekly_net_leases"].isna().eq(~both).all()
    assert (m.loc[both, "weekly_net_leases"] == m.loc[both, "want"]).all()
    flagged = got[got["current_week_ind"] == "Y"]
    assert flagged["date"].nunique() <= 1


def test_a_missing_snapshot_is_no_lost_lease(spark, sf, tmp_path):
    for f in os.listdir(sf):
        os.symlink(os.path.join(sf, f), tmp_path / f)
    os.remove(tmp_path / "daily_leasing.parquet")
    d = pd.read_parquet(os.path.join(sf, "daily_leasing.parquet"))
    gone = (d["floorplan_skey"] == d["floorplan_skey"].min()) & (pd.to_datetime(d["snapshot_date"]) == "2024-03-10")
    d[~gone].to_parquet(tmp_path / "daily_leasing.parquet", coerce_timestamps="us")
    day = dt.date(2024, 3, 10)
    before, after = (RT.community_sunday_leasing(spark, str(r)).toPandas().set_index(["community_skey", "date"])
                     for r in (sf, tmp_path))
    community = int(d["community_skey"][gone].iloc[0]) if gone.any() else None
    assert community is not None
    assert after.loc[(community, day), "total_beds"] == before.loc[(community, day), "total_beds"]
    assert after.loc[(community, day), "net_leases"] >= before.loc[(community, day - dt.timedelta(days=7)), "net_leases"]


def test_weekly_model_has_budgets(spark, sf):
    got = RT.weekly_leasing_model(spark, sf).toPandas()
    assert got["budgeted_occupancy"].dropna().between(0, 1).all() and got["budgeted_occupancy"].notna().mean() > 0.5
    assert got["budgeted_rate"].notna().any() and got["target_occupancy"].notna().any()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_floorplan_rates_market_and_changes(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    got = RT.floorplan_rates(spark, root).toPandas()
    assert not got.duplicated(["floorplan_skey", "week_begin"]).any()

    r = pd.read_parquet(os.path.join(root, "market_readings.parquet")).drop_duplicates("reading_id")
    p = pd.read_parquet(os.path.join(root, "market_properties.parquet"))
    r = r.merge(p[["property_key", "college_name", "impact"]], on="property_key")
    r = r[r["impact"] != "Subject"].copy()
    r["college"] = r["college_name"].str.strip().str.lower()
    upd = pd.to_datetime(r["updated"]).dt.normalize()
    r["week_begin"] = upd - pd.to_timedelta(upd.dt.dayofweek, unit="D")
    r = r[r["rate"].notna()]
    r["rb"] = r["rate"] * r["total_beds"]
    mk = r.groupby(["week_begin", "college", "beds"], as_index=False).agg(rb=("rb", "sum"), b=("total_beds", "sum"))
    mk["want_rate"] = mk["rb"] / mk["b"].replace(0, np.nan)
    prev = mk.assign(week_begin=mk["week_begin"] + pd.Timedelta(days=7))[["week_begin", "college", "beds",
                                                                            "want_rate"]]
    mk = mk.merge(prev.rename(columns={"want_rate": "prev_rate"}), on=["week_begin", "college", "beds"], how="left")
    mk["want_change"] = mk["want_rate"] - mk["prev_rate"]

    g = got.assign(week_begin=pd.to_datetime(got["week_begin"]))
    m = g.merge(mk, on=["week_begin", "college", "beds"], how="left")
    assert len(m) == len(g)
    has = m["want_rate"].notna()
    assert np.allclose(m.loc[has, "market_rate"], m.loc[has, "want_rate"], rtol=1e-9)
    assert m.loc[~has & m["rb"].isna(), "market_rate"].isna().all()
    ch = m["want_change"].notna()
    assert np.allclose(m.loc[ch, "market_rate_change_1w"], m.loc[ch, "want_change"], rtol=1e-9, atol=1e-9)
    assert (m["weeks_left_in_academic_year"] >= 0).all()


def test_floorplan_weekly_new_leases_fallback(spark, sf):
    got = RT.floorplan_rates(spark, sf).toPandas().sort_values(["floorplan_skey", "week_begin"])
    # A positive weekly value stays; a zero week never goes below the largest positive week so far.
    for _, s in got.groupby("floorplan_skey"):
        best = s["subject_weekly_new_leases"].where(s["subject_weekly_new_leases"] > 0).cummax()
        ok = s["subject_weekly_new_leases"].isna() | (s["subject_weekly_new_leases"] > 0)
        assert ok.all()
        assert (s["subject_weekly_new_leases"].dropna() <= best.dropna().reindex(
            s["subject_weekly_new_leases"].dropna().index)).all()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rate_analytics_trailing_leads_and_changes(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    got = RT.rate_analytics(spark, root).toPandas()
    key = ["date", "community_skey", "unit_type"]
    assert not got.duplicated(key).any()

    d = _latest_daily(root)
    f = pd.read_parquet(os.path.join(root, "floorplans.parquet"))
    d = d.merge(f[["floorplan_skey", "bedroom_cnt", "bathroom_cnt"]], on="floorplan_skey", how="left")
    d["unit_type"] = np.where(d["bedroom_cnt"].notna() & d["bathroom_cnt"].notna(),
                              d["bedroom_cnt"].astype("Int64").astype(str) + "BR/"
                              + d["bathroom_cnt"].astype(float).astype(str) + "BA", None)
    acc = _every_day(d, ["unit_type", "net_preleased_beds"])
    base = acc
    # Trailing leads from a panel with every floorplan on every day.
    daily = d.pivot_table(index="snapshot_date", columns=["community_skey", "unit_type"], values="leads", aggfunc="sum", dropna=False)
    daily = daily.reindex(pd.date_range(d["snapshot_date"].min(), d["snapshot_date"].max())).fillna(0)
    t7 = daily.rolling(7, min_periods=1).sum().stack(["community_skey", "unit_type"], future_stack=True).rename("t7")
    prev = base[["floorplan_skey", "snapshot_date", "net_preleased_beds"]].assign(
        snapshot_date=base["snapshot_date"] + pd.Timedelta(days=7)).rename(columns={"net_preleased_beds": "p7"})
    acc = acc.merge(prev, on=["floorplan_skey", "snapshot_date"], how="left")
    same = _ay(acc["snapshot_date"] - pd.Timedelta(days=7)) == _ay(acc["snapshot_date"])
    acc["wk"] = np.where(same, acc["net_preleased_beds"] - acc["p7"], acc["net_preleased_beds"])
    want = acc.groupby(["snapshot_date", "community_skey", "unit_type"], dropna=False, as_index=False).agg(
        wk=("wk", lambda s: s.sum(min_count=1)))
    want = want.rename(columns={"snapshot_date": "date"})
    g = got.assign(date=pd.to_datetime(got["date"]))
    g["unit_type"] = g["unit_type"].where(g["unit_type"].notna(), None)
    want["unit_type"] = want["unit_type"].where(want["unit_type"].notna(), None)
    m = g.merge(want, on=key, how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    known = m[m["unit_type"].notna()].join(t7, on=key)
    assert (known["trailing_7_day_leads"] == known["t7"]).all()
    ok = m["wk"].notna()
    assert (m.loc[ok, "weekly_total_leases_change"] == m.loc[ok, "wk"]).all()
    assert (m["new_lease_sustainable_cap"] >= m["ytd_new_leases"]).all()


def test_shifted_reads_exact_offset(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # Made-up series with a missing day: the value 2 days back is null there.
    rows = [(1, dt.date(2024, 1, 1), 10), (1, dt.date(2024, 1, 2), 11), (1, dt.date(2024, 1, 4), 13),
            (2, dt.date(2024, 1, 3), 5)]
    df = spark.createDataFrame(rows, "k int, date date, v int")
    w = Window.partitionBy("k").orderBy(F.unix_date("date"))
    got = {(r.k, r.date): r.p for r in df.select("k", "date", RT.shifted("v", w, 2).alias("p")).collect()}
    assert got == {(1, dt.date(2024, 1, 1)): None, (1, dt.date(2024, 1, 2)): None,
                   (1, dt.date(2024, 1, 4)): 11, (2, dt.date(2024, 1, 3)): None}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_series_dedup_equals_key_dedup(spark, sf, odd, which):
    from lodgewise.plans.inputs import latest_daily_leasing
    root = sf if which == "sf" else odd
    cols = ["net_preleased_beds", "asking_rent"]
    a = latest_daily_leasing(spark, root, cols, by_floorplan=True)
    b = latest_daily_leasing(spark, root, cols)
    assert a.count() == b.count()
    # Rows tying on loaded_at are copies, so the two picks agree on every column.
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

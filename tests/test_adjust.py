import datetime as dt

import numpy as np
import pytest

from lodgewise.plans.leasing import WEEKLY_FEATURES, weekly_normalised
from lodgewise.series import adjust as A

WEEKS = np.array([d for d in range(19_358, 19_358 + 7 * 104, 7) if dt.date.fromordinal(d + 719_163).month != 9], float)


def wave(days, k=1, phase=0.3):
    return np.sin(2 * np.pi * k * days / 365.25 + phase)


def test_planted_season_goes_and_trend_and_mean_stay():
    trend = 50 + 0.02 * (WEEKS - WEEKS[0])
    season = 8 * wave(WEEKS) + 3 * wave(WEEKS, 4)
    got = A.without_season(WEEKS, trend + season)
    assert np.allclose(got, trend + season.mean(), atol=1e-6)
    assert np.isclose(got.mean(), (trend + season).mean())


def test_added_lines_and_waves():
    values = np.random.default_rng(1).normal(size=len(WEEKS))
    values[[3, 40, 41]] = np.nan
    base = A.without_season(WEEKS, values)
    assert (np.isnan(base) == np.isnan(values)).all()
    assert np.allclose(A.without_season(WEEKS, values + 5 - 0.1 * WEEKS), base + 5 - 0.1 * WEEKS, equal_nan=True, atol=1e-6)
    shift = A.without_season(WEEKS, values + 4 * wave(WEEKS, 2)) - base
    assert np.nanstd(shift) < 1e-8


def test_short_and_constant_series():
    assert np.isnan(A.without_season(WEEKS[:77], np.ones(77))).all()
    assert (A.scaled(A.without_season(WEEKS, np.full(len(WEEKS), 3.3))) == 0).all()
    assert np.allclose(A.scaled(np.array([1.0, np.nan, 3.0])), [-np.sqrt(0.5), 0.0, np.sqrt(0.5)])


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_one_row_per_week_and_means_stay(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    got, raw = A.deseasonalised_measures(spark, root).toPandas(), weekly_normalised(spark, root).toPandas()
    both = got.merge(raw, on=["floorplan_skey", "week_begin"], validate="one_to_one")
    assert len(both) == len(got) == len(raw)
    for c in WEEKLY_FEATURES:
        known = both[c].groupby(both["floorplan_skey"]).transform("count") >= 78
        assert both.loc[known, c].isna().eq(both.loc[known, f"{c}_adjusted"].isna()).all() and both.loc[~known, f"{c}_adjusted"].isna().all()
        means = both[known].groupby("floorplan_skey")[[c, f"{c}_adjusted"]].mean()
        assert np.allclose(means[c], means[f"{c}_adjusted"]) and both[f"{c}_z"].notna().all()
        assert len(means)

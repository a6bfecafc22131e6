"""Weekly floorplan measures without their yearly season, as input for clustering."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lodgewise.plans.leasing import WEEKLY_FEATURES, weekly_features

DAYS_PER_YEAR = 365.25
HARMONICS = 10
LEAST_WEEKS = 78  # a year and a half: with less, season and trend cannot be told apart


def without_season(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` less their yearly season; nan where unknown, and throughout with too few known weeks.

    The season is the wave part of a least-squares fit of a level, a straight trend and
    ``HARMONICS`` yearly waves, centred on the known weeks.  Missing weeks are not filled."""
    known = np.isfinite(values)
    if known.sum() < LEAST_WEEKS:
        return np.full(len(values), np.nan)
    t = days[known]
    angles = 2 * np.pi * np.outer(t, np.arange(1, HARMONICS + 1)) / DAYS_PER_YEAR
    waves = np.hstack([np.sin(angles), np.cos(angles)])
    trend = (t - t.mean()) / DAYS_PER_YEAR
    fit = np.linalg.lstsq(np.column_stack([np.ones(len(t)), trend, waves]), values[known], rcond=None)[0]
    season = waves @ fit[2:]
    out = np.full(len(values), np.nan)
    out[known] = values[known] - (season - season.mean())
    return out


def scaled(values: np.ndarray) -> np.ndarray:
    """(value - mean) / sample deviation; 0 where unknown or when the values do not vary."""
    known = np.isfinite(values)
    if known.sum() < 2:
        return np.zeros(len(values))
    mean, sd = values[known].mean(), values[known].std(ddof=1)
    if sd <= 1e-9 * max(1.0, abs(mean)):
        return np.zeros(len(values))
    return np.where(known, (values - mean) / sd, 0.0)


def deseasonalised(weekly: DataFrame, measures: list[str]) -> DataFrame:
    """``<measure>_adjusted`` and ``<measure>_z`` of every floorplan week.

    Each floorplan is fitted on its own, and its series is bounded by the calendar."""
    names = [f"{c}_adjusted" for c in measures] + [f"{c}_z" for c in measures]

    def adjust(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_begin", ignore_index=True)
        days = pd.to_datetime(series["week_begin"]).to_numpy().astype("datetime64[D]").astype(np.float64)
        adjusted = [without_season(days, series[c].to_numpy(np.float64)) for c in measures]
        columns = dict(zip(names, [*adjusted, *map(scaled, adjusted)]))
        return pd.concat([series[["floorplan_skey", "week_begin"]], pd.DataFrame(columns)], axis=1).replace({np.nan: None})

    schema = "floorplan_skey bigint, week_begin date, " + ", ".join(f"{n} double" for n in names)
    return weekly.groupBy("floorplan_skey").applyInPandas(adjust, schema)


def deseasonalised_measures(spark: SparkSession, root: str) -> DataFrame:
    """Weekly occupancy, prelease, asking rent and leased rate per floorplan, season removed."""
    return deseasonalised(weekly_features(spark, root), WEEKLY_FEATURES)

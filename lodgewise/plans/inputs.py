"""Cleaned views of the input tables shared by several jobs.

Loads are deduplicated as early as possible and only the needed columns are
read, so every job starts from the smallest correct input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.operators.latest import latest_rows, latest_rows_in_series
from lodgewise.sources.tables import read_table

# Milestones of a lease interval, in funnel order.
MILESTONES = ["guest_card", "tour", "app_started", "app_completed", "app_approved",
              "lease_started", "lease_completed", "lease_approved", "cancelled"]


def milestone_key_columns(names: list[str] | None = None) -> list[str]:
    cols = []
    for m in names or MILESTONES:
        cols += [f"{m}_date_key", f"{m}_tod_key"]
    return cols


def latest_intervals(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Newest load of each lease interval, projected to ``columns``."""
    cols = list(dict.fromkeys(["lease_interval_id", "loaded_at", *columns]))
    return latest_rows(read_table(spark, root, "lease_intervals", cols), ["lease_interval_id"], "loaded_at")


def with_milestones(df: DataFrame, names: list[str] | None = None, suffix: str = "_at",
                    keep_keys: bool = False) -> DataFrame:
    """Add one timestamp column per milestone from its date and time keys."""
    names = names or MILESTONES
    out = df.select("*", *[D.milestone_at(f"{m}_date_key", f"{m}_tod_key").alias(m + suffix) for m in names])
    return out if keep_keys else out.drop(*milestone_key_columns(names))


def latest_daily_leasing(spark: SparkSession, root: str, columns: list[str],
                         by_floorplan: bool = False) -> DataFrame:
    """Newest load of each floorplan-day snapshot, projected to ``columns``.

    ``by_floorplan`` deduplicates within a window partitioned by floorplan
    alone, for jobs whose next windows or groupings are per floorplan."""
    cols = list(dict.fromkeys(["floorplan_skey", "snapshot_date", "loaded_at", *columns]))
    raw = read_table(spark, root, "daily_leasing", cols)
    if by_floorplan:
        return latest_rows_in_series(raw, "floorplan_skey", ["snapshot_date"], "loaded_at")
    return latest_rows(raw, ["floorplan_skey", "snapshot_date"], "loaded_at")


def distinct_readings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Market readings with exact repeats removed (a repeat has the same reading id)."""
    df = read_table(spark, root, "market_readings")
    df = latest_rows(df, ["reading_id"], "updated")
    return df.select(*columns) if columns else df


def week_of(ts_col: str) -> F.Column:
    return D.week_begin(F.to_date(F.col(ts_col)))

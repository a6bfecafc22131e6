"""Calendar frames and dense entity-by-date panels.

The calendar is generated from a date range, so its size is fixed by the span
(at most a few thousand rows) and it is safe to broadcast.  Dense panels are
built by exploding the date sequence on each entity row: no join is needed and
every entity gets the same number of rows, so a panel never skews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D


def _lit_date(d: str | dt.date):
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with week (Monday to
    Sunday), month, quarter and academic-year attributes."""
    days = spark.range(1).select(F.explode(F.sequence(_lit_date(start), _lit_date(end))).alias("date"))
    return with_calendar_attributes(days, "date")


def with_calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.select(
        "*",
        D.week_begin(d).alias("week_begin"),
        D.week_end(d).alias("week_end"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        D.academic_year_label(d).alias("academic_year"),
    )


def date_panel(entities: DataFrame, start: str | dt.date, end: str | dt.date,
               date_col: str = "date") -> DataFrame:
    """Every row of ``entities`` times every date from ``start`` to ``end``."""
    return entities.select("*", F.explode(F.sequence(_lit_date(start), _lit_date(end))).alias(date_col))


def carried_forward(df: DataFrame, series: str, date_col: str, last_date: Column) -> DataFrame:
    """Each row of a series once more for every following day without a row.

    A row is carried to the day before the next one, but never past its academic
    year or ``last_date``, so a missing snapshot does not look like a loss.  The
    boolean column ``is_carried`` marks the added rows.  ``df`` has one row per
    series and day; a series holds one calendar of rows.
    """
    d = F.col(date_col)
    next_row = F.lead(d).over(Window.partitionBy(series).orderBy(date_col))
    year_end = F.date_sub(F.add_months(D.academic_year_start(d), 12), 1)
    until = F.greatest(d, F.least(F.coalesce(F.date_sub(next_row, 1), last_date), year_end))
    others = [c for c in df.columns if c != date_col]
    return (df.withColumns({"_from": d, "_until": until})
              .select(*others, "_from", F.explode(F.sequence("_from", "_until")).alias(date_col))
              .withColumn("is_carried", F.col(date_col) != F.col("_from")).drop("_from"))

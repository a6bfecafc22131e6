"""lodgewise: leasing analytics on Spark DataFrames.

Reusable operators (calendar panels, latest-load deduplication, shifted and
calendar-part joins, trailing windows, banding, geo matching), the composite
reporting jobs built from them, streaming upserts, and per-group modelling,
clustering and forecasting jobs.  Every job takes a ``SparkSession`` and the
folder that holds the input Parquet tables.
"""

__all__ = ["session"]

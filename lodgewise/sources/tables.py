"""Reading the input tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Callers
select only the columns they need right after the read, so Catalyst prunes the
scan to those columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "communities", "floorplans", "lease_intervals", "lease_goals", "daily_leasing", "signed_rents", "schools",
    "enrolments", "market_properties", "market_readings", "requisitions", "staff_snapshots", "work_orders",
    "budget_lines", "property_entries", "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
    "events", "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
]


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_location(root, name))
    return df.select(*columns) if columns else df


def register_named_views(spark: SparkSession, root: str, text: str) -> None:
    """Register the input tables that a SQL text mentions as temporary views under their own names."""
    words = set(re.findall(r"\w+", text.lower()))
    for name in TABLES:
        if name in words:
            read_table(spark, root, name).createOrReplaceTempView(name)

"""Grouping rows whose groups are fitted one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

TASKS_PER_CORE = 4


def groups_to_fit(df: DataFrame, *keys: str) -> GroupedData:
    """``df`` grouped by ``keys``, the groups dealt over several tasks per core.

    A series has few bytes but takes long to fit.  Spark merges shuffle
    partitions by their bytes, which would leave many fits to one task; a given
    number of partitions is kept."""
    spark = df.sparkSession
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys).groupBy(*keys)

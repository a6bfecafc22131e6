"""Writing result tables and reading them back.

A written table cuts the lineage of a long plan: downstream steps read the
files instead of recomputing the plan, and a lost executor only loses the
tasks of the current stage.

Each write makes a new version beside the earlier ones.  Readers of an earlier
version keep their files, and ``latest_version`` finds the newest complete one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lodgewise.session import table_path


def write_table(df: DataFrame, name: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of table ``name`` of the input folder
    ``root`` and return a DataFrame over the written files."""
    spark = df.sparkSession
    target = f"{table_path(spark, name, root)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*(partition_by or [])).parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def latest_version(spark: SparkSession, name: str, root: str) -> str:
    """Path of the newest complete version of a table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(spark, name, root))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))
    if not done:
        raise FileNotFoundError(f"table {name} has not been written for {root}")
    return max(s.getPath().getParent().toString() for s in done)

"""Intermediate tables of the corpus jobs.

A written table cuts a long lineage and survives lost executors, because it
lies in the folder that the cluster shares.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lodgewise.session import ensure_work_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back."""
    path = f"{ensure_work_dir(df.sparkSession)}/lodgewise/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

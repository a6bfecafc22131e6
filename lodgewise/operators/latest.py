"""Keep the newest load of each key.

Snapshot tables are delivered again when a source restates a row: the row with
the greatest load time wins, and exact repeats collapse.  ``row_number() == 1``
lets Spark insert a per-partition group limit before the shuffle, so only one
candidate per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str] = "loaded_at",
                tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` value(s).

    Ties on ``order_by`` are broken by ``tie_breakers`` (descending); rows that
    tie on everything are copies of each other, so any of them is the answer.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in [*order, *tie_breakers]])
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def latest_rows_in_series(df: DataFrame, series: str, keys: Sequence[str],
                          order_by: str = "loaded_at") -> DataFrame:
    """One row per (``series``, ``keys``), the greatest ``order_by`` winning,
    deduplicated inside a window partitioned by ``series`` alone.

    Jobs that go on with windows or groupings over the same series (the days
    of one floorplan, say) then reuse this partitioning, so the fact table is
    shuffled once instead of twice.  A series holds one calendar of rows, so
    its partition stays small whatever the table size.
    """
    w = Window.partitionBy(series).orderBy(*[F.col(k) for k in keys], F.col(order_by).desc())
    key = F.struct(*[F.col(k) for k in keys])
    prev = F.lag(key).over(w)
    return (df.withColumn("_first", prev.isNull() | (prev != key))
              .filter(F.col("_first"))
              .drop("_first"))

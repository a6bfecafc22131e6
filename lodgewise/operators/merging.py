"""Joining frames that share columns beyond the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_coalesced(left: DataFrame, right: DataFrame, on: list[str], how: str = "full") -> DataFrame:
    """Join on ``on``; a column that both sides have appears once, with the left
    value where it is known and else the right one, in the type that holds both."""
    shared = [c for c in right.columns if c in left.columns and c not in on]
    joined = left.join(right.withColumnsRenamed({c: f"_right_{c}" for c in shared}), on, how)
    merged = [F.coalesce(c, f"_right_{c}").alias(c) if c in shared else F.col(c) for c in left.columns]
    return joined.select(*merged, *[c for c in right.columns if c not in left.columns])

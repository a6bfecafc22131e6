"""Histogram sort: near-equal shards by exact byte counts.

Documents are ordered by a hash of their text, then by a hash of their id, so
equal texts lie side by side.  Boundaries between shards are found by probing:
each round counts the exact bytes in 4,096 intervals of the key range that still
holds a boundary, and goes on inside the interval that the boundary falls in
until the bytes below it are within the tolerance.  A group of equal texts stays in one
shard, unless that would move a boundary by more than ``GROUP_TOLERANCE`` of a shard.  After the last round each row's
shard is a comparison with the final splitters, and the rows move once.

A null text counts as no bytes.  Rows without an id are ordered as one group.
An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

ROW_BYTES = 16
KEY_BITS = 60
STEP_BITS = 12
STEPS = KEY_BITS // STEP_BITS
TOLERANCE = 0.005
GROUP_TOLERANCE = 0.01
ROWS_PER_CELL = 200_000
MIN_CELLS = 64


def _key(*cols: Column) -> Column:
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def sized_keys(docs: DataFrame) -> DataFrame:
    """doc_id, size, text checksum and the two sort keys of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       _key(text).alias("text_key"), _key(F.col("doc_id")).alias("id_key"))


def _prefix(level: int) -> list[Column]:
    """The key columns cut to their first ``level`` steps."""
    text_bits = KEY_BITS - STEP_BITS * min(level, STEPS)
    id_bits = KEY_BITS - STEP_BITS * max(level - STEPS, 0)
    return [F.shiftright("text_key", text_bits), F.shiftright("id_key", id_bits)]


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The ``shards - 1`` keys (text key, id key) at which a new shard begins.

    A round brings at most 4,096 sums per open boundary to the driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    # boundary -> (interval's prefix of both keys, bytes below the interval)
    still_open = {j: ((0, 0), 0) for j in range(1, shards)}
    found: dict[int, tuple[int, int]] = {}
    for level in range(1, 2 * STEPS + 1):
        if not still_open or not total:
            break
        above, here = _prefix(level - 1), _prefix(level)
        inside = reduce(lambda a, b: a | b, [(above[0] == p) & (above[1] == q)
                                              for p, q in {prefix for prefix, _ in still_open.values()}])
        counted = (keys.filter(inside).groupBy(*[c.alias(n) for c, n in zip(above + here, "abpq")])
                       .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
        intervals: dict[tuple[int, int], list] = {}
        for r in sorted(counted, key=lambda r: (r["p"], r["q"])):
            intervals.setdefault((r["a"], r["b"]), []).append(r)
        for j, (prefix, below) in list(still_open.items()):
            target = total * j / shards
            rows = intervals[prefix]
            for i, r in enumerate(rows):
                if below + r["bytes"] >= target or i == len(rows) - 1:
                    break
                below += r["bytes"]
            under, over = target - below, below + r["bytes"] - target
            near = allowed if level < STEPS else max(allowed, GROUP_TOLERANCE * total / shards)
            if min(under, over) <= near or r["n"] == 1 or level == 2 * STEPS:
                at = (r["p"], r["q"]) if under <= over else _after(r["p"], r["q"], level)
                found[j] = _full_key(at, level)
                del still_open[j]
            else:
                still_open[j] = ((r["p"], r["q"]), below)
    return [found[j] for j in sorted(found)]


def _after(p: int, q: int, level: int) -> tuple[int, int]:
    return (p + 1, 0) if level <= STEPS else (p, q + 1)


def _full_key(prefix: tuple[int, int], level: int) -> tuple[int, int]:
    return (prefix[0] << (KEY_BITS - STEP_BITS * min(level, STEPS)),
            prefix[1] << (KEY_BITS - STEP_BITS * max(level - STEPS, 0)))


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """doc_id, size, text_crc32, shard (0 to ``shards - 1``) and slot, gapless from 0 in its shard.

    Slots are numbered in cells, each a fixed share of a shard, so that no task
    sorts a whole shard.
    """
    keys = materialise(sized_keys(docs), "shard-keys")
    at_or_after = [(F.col("text_key") > t) | ((F.col("text_key") == t) & (F.col("id_key") >= d))
                   for t, d in find_splitters(keys, shards, tolerance)]
    shard = reduce(lambda a, b: a + b, [c.cast("int") for c in at_or_after], F.lit(0))
    cells = max(MIN_CELLS, keys.count() // (shards * ROWS_PER_CELL))
    placed = keys.withColumns({"shard": shard, "cell": F.pmod(F.xxhash64("id_key", F.lit(1)), F.lit(cells)).cast("int")})
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
                   .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")))
    in_cell = Window.partitionBy("shard", "cell").orderBy("text_key", "id_key")
    return (placed.withColumn("_n", F.row_number().over(in_cell) - 1).join(first, ["shard", "cell"])
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("_n")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = shard_by_bytes(read_table(spark, root, "documents", ["doc_id", "text"]), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

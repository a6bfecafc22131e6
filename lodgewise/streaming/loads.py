"""Streaming jobs over load files: current-state tables and funnel counts.

Each job reads its table folder as a file stream and processes what has arrived
(``availableNow``: every file present at start, in as many micro-batches as the
``max_files_per_batch`` limit gives).  A micro-batch is reduced to the newest load
of each key and appended to the job's stored loads; nothing stored is ever
rewritten.  The newest load of each key is picked when the table is read.  A
batch that was cut off and runs again only stores rows twice, which the same
step removes, so a stop at any moment loses and doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.operators.latest import latest_rows
from lodgewise.session import stream_dir
from lodgewise.sources.tables import table_location

DEFAULT_MAX_FILES = 64

# Funnel milestones counted per community and day, with their output names.
FUNNEL_COUNTS = [("guest_card", "guest_cards"), ("tour", "tours"),
                 ("app_approved", "app_approvals"), ("lease_approved", "lease_approvals")]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def run_available(spark: SparkSession, source: str, checkpoint: str,
                  handle_batch: Callable[[DataFrame, int], None], max_files: int) -> None:
    """Stream every file now present under ``source`` through ``handle_batch``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    if _is_file(spark, path):
        # A table stored as one file: the file source takes a plain path as its
        # partition base folder, so it gets a glob matching just that file.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    stream = reader.parquet(path)
    query = (stream.writeStream.foreachBatch(handle_batch)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def store_latest(spark: SparkSession, source: str, base: str, keys: list[str],
                 shape: Callable[[DataFrame], DataFrame], max_files: int) -> DataFrame:
    """Append the newest loads of every new file to ``{base}/loads`` and return
    the newest load of each key, over all batches so far.

    ``shape`` picks the columns to keep; ``keys`` and ``loaded_at`` must be among them.
    """
    loads = f"{base}/loads"

    def append(batch: DataFrame, batch_id: int) -> None:
        latest_rows(shape(batch), keys, "loaded_at").write.mode("append").parquet(loads)

    schema = shape(spark.read.parquet(source)).schema
    spark.createDataFrame([], schema).write.mode("append").parquet(loads)  # the folder exists before the first load
    run_available(spark, source, f"{base}/checkpoint", append, max_files)
    return latest_rows(spark.read.schema(schema).parquet(loads), keys, "loaded_at")


# --------------------------------------------------------------------------- lease intervals

def upsert_lease_intervals(spark: SparkSession, source: str, base: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Current state of every lease interval: the columns of its newest load."""
    return store_latest(spark, source, base, ["lease_interval_id"], lambda df: df, max_files)


def lease_interval_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lease-interval loads of ``root`` into the current-state table."""
    source = table_location(root, "lease_intervals")
    return upsert_lease_intervals(spark, source, stream_dir(spark, "lease_interval_upsert", source))


LEASE_INTERVAL_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lease_interval_id ORDER BY loaded_at DESC) AS rn
  FROM lease_intervals) WHERE rn = 1
"""


def _activity_date(m: str) -> F.Column:
    """Calendar day of milestone ``m``: its date key plus its seconds of day."""
    return F.date_add(D.date_from_key(f"{m}_date_key"), F.floor(F.col(f"{m}_tod_key") / 86400).cast("int"))


def funnel_versions(batch: DataFrame) -> DataFrame:
    """Per interval version: key, load time, community and milestone days."""
    return batch.select("lease_interval_id", "loaded_at", "community_skey",
                        *[_activity_date(m).alias(out) for m, out in FUNNEL_COUNTS])


def stream_funnel_counts(spark: SparkSession, source: str, base: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Daily funnel counts per community, kept current as interval loads arrive.

    The counts are those of each interval's newest version, so a newer load moves
    an interval's milestones to their new days.
    """
    versions = store_latest(spark, source, base, ["lease_interval_id"], funnel_versions, max_files)
    counters = [name for _, name in FUNNEL_COUNTS]
    milestone = F.explode(F.array(*[F.struct(F.col(name).alias("activity_date"), F.lit(name).alias("counter"))
                                    for name in counters]))
    return (versions.select("community_skey", milestone.alias("m")).select("community_skey", "m.*")
                    .filter(F.col("activity_date").isNotNull())
                    .groupBy("community_skey", "activity_date")
                    .agg(*[F.count(F.when(F.col("counter") == name, 1)).alias(name) for name in counters]))


def lead_funnel_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lease-interval loads of ``root`` into daily funnel counts."""
    source = table_location(root, "lease_intervals")
    return stream_funnel_counts(spark, source, stream_dir(spark, "lead_funnel_daily_stream", source))


def _day_sql(m: str) -> str:
    return (f"CASE WHEN {m}_date_key <> 99991231 THEN CAST(try_strptime(CAST({m}_date_key AS VARCHAR), '%Y%m%d') "
            f"AS DATE) + CAST(floor({m}_tod_key / 86400) AS INTEGER) END")


LEAD_FUNNEL_DAILY_STREAM_SQL = f"""
WITH li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lease_interval_id ORDER BY loaded_at DESC) AS rn
                           FROM lease_intervals) WHERE rn = 1),
m AS (
  SELECT community_skey, {_day_sql('guest_card')} AS d, 1 AS g, 0 AS t, 0 AS aa, 0 AS la FROM li
  UNION ALL SELECT community_skey, {_day_sql('tour')}, 0, 1, 0, 0 FROM li
  UNION ALL SELECT community_skey, {_day_sql('app_approved')}, 0, 0, 1, 0 FROM li
  UNION ALL SELECT community_skey, {_day_sql('lease_approved')}, 0, 0, 0, 1 FROM li
)
SELECT community_skey, d AS activity_date, CAST(sum(g) AS BIGINT) AS guest_cards, CAST(sum(t) AS BIGINT) AS tours,
       CAST(sum(aa) AS BIGINT) AS app_approvals, CAST(sum(la) AS BIGINT) AS lease_approvals
FROM m WHERE d IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- daily snapshots

def upsert_daily_snapshots(spark: SparkSession, source: str, base: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Clean snapshots kept current from daily-leasing loads in any order; late
    loads win only with a newer load time."""
    return store_latest(spark, source, base, ["floorplan_skey", "snapshot_date"], lambda df: df, max_files)


def daily_leasing_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the daily-leasing loads of ``root`` into the clean snapshots."""
    source = table_location(root, "daily_leasing")
    df = upsert_daily_snapshots(spark, source, stream_dir(spark, "daily_leasing_stream_latest", source))
    return df.select("floorplan_skey", "snapshot_date", "net_preleased_beds", "loaded_at")


DAILY_LEASING_STREAM_LATEST_SQL = """
SELECT floorplan_skey, snapshot_date, net_preleased_beds, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) AS rn
  FROM daily_leasing) WHERE rn = 1
"""

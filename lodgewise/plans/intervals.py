"""Lease-interval loads: validation, profiling and categorical encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.plans.inputs import MILESTONES, latest_intervals
from lodgewise.sources.sinks import latest_version, write_table
from lodgewise.sources.tables import read_table

SECONDS_PER_DAY = 86400
LEASE_FLAGS = ["new_lease_ind", "renewal_lease_ind", "transfer_lease_ind", "month_to_month_lease_ind"]


def validate_intervals(raw: DataFrame, communities: DataFrame) -> DataFrame:
    """Every input row with ``reason``: the first failing check (bad date key,
    time of day outside the day, unknown community, no lease type) or null."""
    known = communities.select("community_skey").distinct().withColumn("_known", F.lit(True))
    bad_date = F.lit(False)
    bad_time = F.lit(False)
    for m in MILESTONES:
        k = F.col(f"{m}_date_key")
        bad_date = bad_date | F.coalesce((k != D.UNKNOWN_DATE_KEY) & D.date_from_key(k).isNull(), F.lit(True))
        t = F.col(f"{m}_tod_key")
        bad_time = bad_time | F.coalesce((t < 0) | (t >= SECONDS_PER_DAY), F.lit(True))
    any_type = F.lit(False)
    for f in LEASE_FLAGS:
        any_type = any_type | F.coalesce(F.col(f), F.lit(False))
    j = raw.join(known, "community_skey", "left")
    reason = (F.when(bad_date, "bad_date").when(bad_time, "bad_time")
               .when(F.col("_known").isNull(), "unknown_community").when(~any_type, "no_lease_type"))
    out = j.withColumn("reason", reason).drop("_known")
    return out.select(*raw.columns, "reason", F.col("reason").isNotNull().alias("quarantined"))


def lease_interval_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw lease-interval loads.  One write, partitioned by the
    ``quarantined`` flag, yields the clean table (``quarantined=false``) and the
    quarantine table with reasons (``quarantined=true``)."""
    raw = read_table(spark, root, "lease_intervals")
    comm = read_table(spark, root, "communities", ["community_skey"])
    checked = write_table(validate_intervals(raw, comm), "lease_interval_checked", root, partition_by=["quarantined"])
    return checked.select("lease_interval_id", "loaded_at", "reason", "quarantined")


def clean_and_quarantine_paths(spark: SparkSession, root: str) -> tuple[str, str]:
    base = latest_version(spark, "lease_interval_checked", root)
    return f"{base}/quarantined=false", f"{base}/quarantined=true"


def _bad_date_sql(m: str) -> str:
    k = f"{m}_date_key"
    return (f"({k} IS NULL OR ({k} <> 99991231 AND try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') IS NULL)"
            f" OR ({k} <> 99991231 AND length(CAST({k} AS VARCHAR)) <> 8))")


LEASE_INTERVAL_INGEST_SQL = f"""
SELECT lease_interval_id, loaded_at,
  CASE WHEN {' OR '.join(_bad_date_sql(m) for m in MILESTONES)} THEN 'bad_date'
       WHEN {' OR '.join(f'coalesce({m}_tod_key NOT BETWEEN 0 AND 86399, true)' for m in MILESTONES)} THEN 'bad_time'
       WHEN community_skey NOT IN (SELECT community_skey FROM communities WHERE community_skey IS NOT NULL)
            OR community_skey IS NULL THEN 'unknown_community'
       WHEN NOT ({' OR '.join(f'coalesce({f}, false)' for f in LEASE_FLAGS)}) THEN 'no_lease_type'
  END AS reason
FROM lease_intervals
"""

LEASE_INTERVAL_INGEST_SQL = f"""
SELECT lease_interval_id, loaded_at, reason, reason IS NOT NULL AS quarantined FROM ({LEASE_INTERVAL_INGEST_SQL})
"""


# --------------------------------------------------------------------------- profiles

def category_profile_frame(df: DataFrame) -> DataFrame:
    """Frequency of every value (null included) of every string column.  Rows
    are unpivoted to (column, value) pairs and counted with map-side partial
    aggregation, so low-cardinality columns never concentrate raw rows."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))
    return (df.select(pairs.alias("p")).select("p.column", "p.value")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def category_profile(spark: SparkSession, root: str, table: str = "lease_intervals") -> DataFrame:
    """Value frequencies of every text column of ``table`` (all rows)."""
    return category_profile_frame(read_table(spark, root, table))


def approx_distinct_residents(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (last name, first name) pairs per community, from a
    HyperLogLog++ sketch merged across tasks (no shuffle of the names)."""
    li = read_table(spark, root, "lease_intervals", ["community_skey", "resident_last_name", "resident_first_name"])
    return li.groupBy("community_skey").agg(
        F.approx_count_distinct(F.struct("resident_last_name", "resident_first_name"), rsd).alias("residents"))


APPROX_DISTINCT_RESIDENTS_EXACT_SQL = """
SELECT community_skey, count(DISTINCT (resident_last_name, resident_first_name)) AS residents
FROM lease_intervals GROUP BY 1
"""


# --------------------------------------------------------------------------- encoding

UNKNOWN = "Unknown"


def category_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Originating lead source of each interval (newest load) as a sorted integer
    code and its frequency; the code-to-source mapping is written as a table.

    The mapping is built from the distinct sources only, so the ordered window
    that numbers them sees one row per category, never one row per interval.
    """
    li = latest_intervals(spark, root, ["originating_lead_source"])
    src = li.select("lease_interval_id", F.coalesce("originating_lead_source", F.lit(UNKNOWN)).alias("source"))
    freq = src.groupBy("source").agg(F.count(F.lit(1)).alias("freq"))
    mapping = freq.select("source", "freq", (F.row_number().over(Window.orderBy("source")) - 1).cast("int")
                          .alias("code"))
    mapping = write_table(mapping, "lead_source_codes", root)
    # One map value holds the few sources, so the intervals are not moved to meet them.
    codes = mapping.select(F.map_from_entries(F.collect_list(F.struct("source", F.struct("code", "freq"))))).scalar()
    found = F.element_at(codes, F.col("source"))
    return src.select("lease_interval_id", "source", found["code"].alias("code"), found["freq"].alias("freq"))


def one_hot(df: DataFrame, code_col: str, n_codes: int, prefix: str = "is_") -> DataFrame:
    """Indicator columns ``prefix0 .. prefix{n-1}`` for an integer code column."""
    return df.select("*", *[(F.col(code_col) == i).cast("int").alias(f"{prefix}{i}") for i in range(n_codes)])


CATEGORY_ENCODING_SQL = """
WITH li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lease_interval_id ORDER BY loaded_at DESC) AS rn
                           FROM lease_intervals) WHERE rn = 1),
s AS (SELECT lease_interval_id, coalesce(originating_lead_source, 'Unknown') AS source FROM li),
f AS (SELECT source, count(*) AS freq FROM s GROUP BY 1),
m AS (SELECT source, freq, CAST(row_number() OVER (ORDER BY source COLLATE "C") - 1 AS INTEGER) AS code FROM f)
SELECT s.lease_interval_id, s.source, m.code, m.freq FROM s JOIN m ON s.source = m.source
"""

CATEGORY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS n FROM lease_intervals GROUP BY 2"
    for c in ["lease_app_nkey", "bed_space_nbr", "resident_first_name", "resident_last_name", "lease_agent_name",
              "originating_lead_source", "converting_lead_source", "lease_status"])

"""Lead lifecycle: one cleaned row per lease interval.

Each interval's newest load is turned into milestone timestamps (date key plus
time-of-day seconds, the unknown date key giving null).  Later milestones fill
gaps in earlier ones, the last activity and last milestone are derived, and the
interval is labelled with its community (manager names taken from the current
version of the community) and floorplan.  Intervals of past or non-reporting
communities and intervals with no activity at all are left out.

Scale: the interval table is the only large input; communities and floorplans
are dimensions that Spark broadcasts by measured size.  The one shuffle is the
newest-load deduplication by interval id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.operators.dimensions import resolve_current
from lodgewise.plans.inputs import MILESTONES, latest_intervals, milestone_key_columns, with_milestones
from lodgewise.sources.sinks import write_table
from lodgewise.sources.tables import read_table

LAST_MILESTONE_LABELS = [
    ("lease_approved", "Lease Approved"),
    ("lease_completed", "Lease Completed"),
    ("lease_started", "Lease Started"),
    ("app_approved", "Application Approved"),
    ("app_completed", "Application Completed"),
    ("app_started", "Application Started"),
    ("tour", "First Visit/Tour"),
    ("guest_card", "Guest Card Created"),
]

# Each milestone takes the first known of itself and the later milestones
# listed here (application started stops at lease started).
FILL_CHAINS = {
    "app_started": ["app_started", "app_completed", "app_approved", "lease_started"],
    "app_completed": ["app_completed", "app_approved", "lease_started", "lease_completed", "lease_approved"],
    "app_approved": ["app_approved", "lease_started", "lease_completed", "lease_approved"],
    "lease_started": ["lease_started", "lease_completed", "lease_approved"],
    "lease_completed": ["lease_completed", "lease_approved"],
}

FLOOR_TS = dt.datetime(1900, 1, 1)

OUTPUT_COLUMNS = [
    "lease_interval_id", "community_name", "property_cd", "portfolio_mgr_name", "portfolio_sls_mgr_name",
    "floorplan_name", "lease_type", "resident_name", "last_activity_at", "last_milestone",
    *[f"{m}_at" for m in MILESTONES[:-1]], "cancelled_at", "bed_cnt",
]


def lifecycle_rows(intervals: DataFrame, communities: DataFrame, floorplans: DataFrame) -> DataFrame:
    """Lifecycle rows from deduplicated intervals and the two dimensions."""
    comm = resolve_current(communities, "community_bkey", ["portfolio_mgr_name", "portfolio_sls_mgr_name"])
    comm = comm.select("community_skey", "community_name", "property_cd", "current_portfolio_mgr_name",
                       "current_portfolio_sls_mgr_name", "mgmt_status", "keystone_reporting_ind")
    comm = comm.filter(F.col("keystone_reporting_ind") & (F.upper("mgmt_status") != "PAST"))

    m = with_milestones(intervals)
    raw = {name: F.col(f"{name}_at") for name in MILESTONES}
    others = [raw[n] for n in MILESTONES if n != "cancelled"]
    last_activity = F.greatest(*raw.values())
    cancelled_last = raw["cancelled"].isNotNull() & (raw["cancelled"] >= F.coalesce(F.greatest(*others),
                                                                                  F.lit(FLOOR_TS)))
    label = F.when(cancelled_last, F.lit("Cancelled"))
    for name, text in LAST_MILESTONE_LABELS:
        label = label.when(raw[name].isNotNull(), F.lit(text))
    lease_type = (F.when(F.col("new_lease_ind"), "New").when(F.col("renewal_lease_ind"), "Renewal Stay")
                  .when(F.col("transfer_lease_ind"), "Renewal Transfer")
                  .when(F.col("month_to_month_lease_ind"), "Month-to-Month"))
    filled = {name: F.coalesce(*[raw[c] for c in chain]) for name, chain in FILL_CHAINS.items()}

    rows = m.select(
        "lease_interval_id", "community_skey", "floorplan_skey",
        lease_type.alias("lease_type"),
        F.concat(F.col("resident_last_name"), F.lit(", "),
                 F.coalesce(F.col("resident_first_name"), F.lit(""))).alias("resident_name"),
        last_activity.alias("last_activity_at"),
        label.alias("last_milestone"),
        raw["guest_card"].alias("guest_card_at"),
        raw["tour"].alias("tour_at"),
        *[filled[n].alias(f"{n}_at") for n in FILL_CHAINS],
        raw["lease_approved"].alias("lease_approved_at"),
        F.when(raw["lease_approved"] > raw["cancelled"], F.lit(None).cast("timestamp"))
         .otherwise(raw["cancelled"]).alias("cancelled_at"),
        F.when(F.col("bed_cnt").isNull() & raw["lease_approved"].isNotNull(), F.lit(1))
         .otherwise(F.col("bed_cnt")).cast("int").alias("bed_cnt"),
    ).filter(F.col("last_activity_at").isNotNull())

    fp = floorplans.select("floorplan_skey", "floorplan_name")
    out = (rows.join(comm, "community_skey", "inner")
               .join(fp, "floorplan_skey", "left")
               .withColumnRenamed("current_portfolio_mgr_name", "portfolio_mgr_name")
               .withColumnRenamed("current_portfolio_sls_mgr_name", "portfolio_sls_mgr_name"))
    return out.select(*OUTPUT_COLUMNS)


def lead_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Build the lifecycle table from ``root`` and write it as the
    newest version, which replaces the previous one; returns the written table."""
    intervals = latest_intervals(spark, root, [
        "community_skey", "floorplan_skey", "resident_first_name", "resident_last_name", "new_lease_ind",
        "renewal_lease_ind", "transfer_lease_ind", "month_to_month_lease_ind", "bed_cnt",
        *milestone_key_columns()])
    communities = read_table(spark, root, "communities")
    floorplans = read_table(spark, root, "floorplans", ["floorplan_skey", "floorplan_name"])
    return write_table(lifecycle_rows(intervals, communities, floorplans), "lead_lifecycle", root)


def _ms_sql(m: str) -> str:
    return (f"CASE WHEN {m}_date_key = 99991231 THEN NULL ELSE make_timestamp({m}_date_key // 10000, "
            f"{m}_date_key // 100 % 100, {m}_date_key % 100, {m}_tod_key // 3600, {m}_tod_key % 3600 // 60, "
            f"{m}_tod_key % 60) END AS {m}_at")


# Reference SQL (DuckDB dialect) stating what lead_lifecycle returns.
LEAD_LIFECYCLE_SQL = f"""
WITH li AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lease_interval_id ORDER BY loaded_at DESC) AS rn
    FROM lease_intervals) WHERE rn = 1
), m AS (
  SELECT *, {", ".join(_ms_sql(x) for x in MILESTONES)} FROM li
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY community_bkey
                                 ORDER BY row_effective_date DESC, community_skey DESC) AS rn
    FROM communities WHERE current_row_ind) WHERE rn = 1
), dc AS (
  SELECT c.community_skey, c.community_name, c.property_cd,
         coalesce(k.portfolio_mgr_name, c.portfolio_mgr_name) AS portfolio_mgr_name,
         coalesce(k.portfolio_sls_mgr_name, c.portfolio_sls_mgr_name) AS portfolio_sls_mgr_name
  FROM communities c LEFT JOIN cur k ON c.community_bkey = k.community_bkey
  WHERE c.keystone_reporting_ind AND upper(c.mgmt_status) <> 'PAST'
), g AS (
  SELECT *,
    greatest(coalesce(guest_card_at, TIMESTAMP '1900-01-01'), coalesce(tour_at, TIMESTAMP '1900-01-01'),
             coalesce(app_started_at, TIMESTAMP '1900-01-01'), coalesce(app_completed_at, TIMESTAMP '1900-01-01'),
             coalesce(app_approved_at, TIMESTAMP '1900-01-01'), coalesce(lease_started_at, TIMESTAMP '1900-01-01'),
             coalesce(lease_completed_at, TIMESTAMP '1900-01-01'),
             coalesce(lease_approved_at, TIMESTAMP '1900-01-01')) AS others_max
  FROM m
)
SELECT g.lease_interval_id, dc.community_name, dc.property_cd, dc.portfolio_mgr_name, dc.portfolio_sls_mgr_name,
  f.floorplan_name,
  CASE WHEN new_lease_ind THEN 'New' WHEN renewal_lease_ind THEN 'Renewal Stay'
       WHEN transfer_lease_ind THEN 'Renewal Transfer' WHEN month_to_month_lease_ind THEN 'Month-to-Month' END
    AS lease_type,
  resident_last_name || ', ' || coalesce(resident_first_name, '') AS resident_name,
  nullif(greatest(others_max, coalesce(cancelled_at, TIMESTAMP '1900-01-01')), TIMESTAMP '1900-01-01')
    AS last_activity_at,
  CASE WHEN cancelled_at IS NOT NULL AND cancelled_at >= others_max THEN 'Cancelled'
       WHEN lease_approved_at IS NOT NULL THEN 'Lease Approved'
       WHEN lease_completed_at IS NOT NULL THEN 'Lease Completed'
       WHEN lease_started_at IS NOT NULL THEN 'Lease Started'
       WHEN app_approved_at IS NOT NULL THEN 'Application Approved'
       WHEN app_completed_at IS NOT NULL THEN 'Application Completed'
       WHEN app_started_at IS NOT NULL THEN 'Application Started'
       WHEN tour_at IS NOT NULL THEN 'First Visit/Tour'
       WHEN guest_card_at IS NOT NULL THEN 'Guest Card Created' END AS last_milestone,
  guest_card_at, tour_at,
  coalesce(app_started_at, app_completed_at, app_approved_at, lease_started_at) AS app_started_at,
  coalesce(app_completed_at, app_approved_at, lease_started_at, lease_completed_at, lease_approved_at)
    AS app_completed_at,
  coalesce(app_approved_at, lease_started_at, lease_completed_at, lease_approved_at) AS app_approved_at,
  coalesce(lease_started_at, lease_completed_at, lease_approved_at) AS lease_started_at,
  coalesce(lease_completed_at, lease_approved_at) AS lease_completed_at,
  lease_approved_at,
  CASE WHEN lease_approved_at > cancelled_at THEN NULL ELSE cancelled_at END AS cancelled_at,
  CAST(CASE WHEN bed_cnt IS NULL AND lease_approved_at IS NOT NULL THEN 1 ELSE bed_cnt END AS INTEGER) AS bed_cnt
FROM g
JOIN dc ON g.community_skey = dc.community_skey
LEFT JOIN floorplans f ON g.floorplan_skey = f.floorplan_skey
WHERE greatest(others_max, coalesce(cancelled_at, TIMESTAMP '1900-01-01')) > TIMESTAMP '1900-01-01'
"""

"""Jobs over the daily leasing snapshot (one row per floorplan and day).

All of them start from the newest load of each floorplan-day.  The snapshot
grows by floorplans x days; every window here is partitioned by floorplan or
community, whose length is bounded by the reporting span, so no window
partition grows with the size of the portfolio.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.functions.columns import safe_div
from lodgewise.operators.calendar import date_panel, with_calendar_attributes
from lodgewise.operators.latest import latest_rows
from lodgewise.plans.inputs import latest_daily_leasing
from lodgewise.sources.sinks import write_table
from lodgewise.sources.tables import read_table

SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)

SNAPSHOT_COUNTERS = ["leads", "tours", "applications", "approved_leases", "net_preleased_beds"]


# --------------------------------------------------------------------------- clean snapshot

def daily_leasing_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest load of each floorplan-day, written as the clean snapshot table
    partitioned by snapshot date.

    Deduplication shuffles on the (floorplan, day) key, so every task gets a
    slice of many days.  A rebalance on the date before the write groups
    each day's rows into few files.  Adaptive execution splits a large day
    into chunks of the advisory partition size and merges small days, so no
    task holds a whole day of a large portfolio.
    """
    raw = read_table(spark, root, "daily_leasing")
    clean = latest_rows(raw, ["floorplan_skey", "snapshot_date"], "loaded_at").hint("rebalance", "snapshot_date")
    written = write_table(clean, "daily_leasing_latest", root, partition_by=["snapshot_date"])
    return written.select("floorplan_skey", "snapshot_date", "net_preleased_beds", "loaded_at")


DAILY_LEASING_LATEST_SQL = """
SELECT floorplan_skey, snapshot_date, net_preleased_beds, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) AS rn
  FROM daily_leasing) WHERE rn = 1
"""

_LATEST_DL = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) AS rn
  FROM daily_leasing) WHERE rn = 1)"""


# --------------------------------------------------------------------------- rollup

def lead_mgmt_rollup_frame(daily: DataFrame) -> DataFrame:
    rent_w = F.when(F.col("asking_rent").isNotNull(), F.col("rentable_bed_cnt"))
    agg = daily.groupBy("snapshot_date", "community_skey", "floorplan_skey").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in SNAPSHOT_COUNTERS],
        F.sum(F.col("asking_rent") * F.col("rentable_bed_cnt")).alias("_rent_x_beds"),
        F.sum(rent_w).alias("_beds"),
    )
    out = with_calendar_attributes(agg, "snapshot_date")
    return out.select(
        "snapshot_date", "community_skey", "floorplan_skey", "week_begin", "week_end", "month", "quarter",
        "academic_year", *SNAPSHOT_COUNTERS, safe_div("_rent_x_beds", "_beds").alias("asking_rent"))


def lead_mgmt_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily leasing counters per day, community and floorplan with calendar
    attributes and a bed-weighted asking rent."""
    daily = latest_daily_leasing(spark, root, ["community_skey", "rentable_bed_cnt", "asking_rent",
                                               *SNAPSHOT_COUNTERS])
    return lead_mgmt_rollup_frame(daily)


LEAD_MGMT_ROLLUP_SQL = f"""
SELECT snapshot_date, community_skey, floorplan_skey,
  CAST(date_trunc('week', snapshot_date) AS DATE) AS week_begin,
  CAST(date_trunc('week', snapshot_date) AS DATE) + 6 AS week_end,
  CAST(month(snapshot_date) AS INTEGER) AS month, CAST(quarter(snapshot_date) AS INTEGER) AS quarter,
  CAST(year(snapshot_date) - CASE WHEN month(snapshot_date) < 8 THEN 1 ELSE 0 END AS VARCHAR) || '/' ||
  CAST(year(snapshot_date) - CASE WHEN month(snapshot_date) < 8 THEN 1 ELSE 0 END + 1 AS VARCHAR) AS academic_year,
  CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(tours) AS BIGINT) AS tours,
  CAST(sum(applications) AS BIGINT) AS applications, CAST(sum(approved_leases) AS BIGINT) AS approved_leases,
  CAST(sum(net_preleased_beds) AS BIGINT) AS net_preleased_beds,
  sum(asking_rent * rentable_bed_cnt) /
    nullif(sum(CASE WHEN asking_rent IS NOT NULL THEN rentable_bed_cnt END), 0) AS asking_rent
FROM {_LATEST_DL} d
GROUP BY ALL
"""


# --------------------------------------------------------------------------- trailing funnel windows

def funnel_trailing_windows(spark: SparkSession, root: str, start: dt.date = SPAN_START,
                            end: dt.date = SPAN_END) -> DataFrame:
    """Daily leads and approvals per floorplan on a gap-free panel with trailing
    row-window sums (7-row, 4-week, additional 4-week and prior-year frames).

    Row frames only mean days on a gap-free panel, so the panel is built first:
    each floorplan is exploded over the span and left-joined to its counts.  All
    frames share one window partitioning and ordering, i.e. one sort.
    """
    daily = latest_daily_leasing(spark, root, ["leads", "approved_leases"])
    fps = daily.select("floorplan_skey").distinct()
    panel = date_panel(fps, start, end)
    counts = daily.select("floorplan_skey", F.col("snapshot_date").alias("date"), "leads", "approved_leases")
    p = panel.join(counts, ["floorplan_skey", "date"], "left").select(
        "floorplan_skey", "date",
        F.coalesce("leads", F.lit(0)).cast("int").alias("leads"),
        F.coalesce("approved_leases", F.lit(0)).cast("int").alias("approved_leases"))
    w = Window.partitionBy("floorplan_skey").orderBy("date")

    def frame_sum(c: str, lo: int, hi: int):
        return F.coalesce(F.sum(c).over(w.rowsBetween(lo, hi)), F.lit(0)).cast("bigint")

    return p.select(
        "floorplan_skey", "date", "leads", "approved_leases",
        frame_sum("leads", -7, 0).alias("leads_7"),
        frame_sum("approved_leases", -7, 0).alias("approved_7"),
        (frame_sum("leads", -27, 0) / 4).alias("leads_4wk"),
        (frame_sum("approved_leases", -29, 0) / 4).alias("approved_4wk"),
        (frame_sum("leads", -59, -31) / 4).alias("leads_additional"),
        (frame_sum("approved_leases", -59, -31) / 4).alias("approved_additional"),
        frame_sum("leads", -364, -357).alias("leads_prior_year"),
        frame_sum("approved_leases", -364, -357).alias("approved_prior_year"),
    )


FUNNEL_TRAILING_WINDOWS_SQL = f"""
WITH d AS {_LATEST_DL},
p AS (
  SELECT f.floorplan_skey, CAST(g.date AS DATE) AS date
  FROM (SELECT DISTINCT floorplan_skey FROM d) f,
       generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(date)
), x AS (
  SELECT p.floorplan_skey, p.date, CAST(coalesce(d.leads, 0) AS INTEGER) AS leads,
         CAST(coalesce(d.approved_leases, 0) AS INTEGER) AS approved_leases
  FROM p LEFT JOIN d ON p.floorplan_skey = d.floorplan_skey AND p.date = d.snapshot_date
)
SELECT floorplan_skey, date, leads, approved_leases,
  CAST(coalesce(sum(leads) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS leads_7,
  CAST(coalesce(sum(approved_leases) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW), 0) AS BIGINT)
    AS approved_7,
  coalesce(sum(leads) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW), 0) / 4 AS leads_4wk,
  coalesce(sum(approved_leases) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0) / 4 AS approved_4wk,
  coalesce(sum(leads) OVER (w ROWS BETWEEN 59 PRECEDING AND 31 PRECEDING), 0) / 4 AS leads_additional,
  coalesce(sum(approved_leases) OVER (w ROWS BETWEEN 59 PRECEDING AND 31 PRECEDING), 0) / 4
    AS approved_additional,
  CAST(coalesce(sum(leads) OVER (w ROWS BETWEEN 364 PRECEDING AND 357 PRECEDING), 0) AS BIGINT)
    AS leads_prior_year,
  CAST(coalesce(sum(approved_leases) OVER (w ROWS BETWEEN 364 PRECEDING AND 357 PRECEDING), 0) AS BIGINT)
    AS approved_prior_year
FROM x
WINDOW w AS (PARTITION BY floorplan_skey ORDER BY date)
"""


# --------------------------------------------------------------------------- daily flow

def daily_flow_from_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Daily net preleased gain per floorplan recovered from year-to-date values:
    the difference to the previous snapshot row of the same academic year."""
    daily = latest_daily_leasing(spark, root, ["net_preleased_beds"], by_floorplan=True)
    w = Window.partitionBy("floorplan_skey", D.academic_year_start("snapshot_date")).orderBy("snapshot_date")
    prev = F.lag("net_preleased_beds").over(w)
    return daily.select(
        "floorplan_skey", "snapshot_date",
        F.when(prev.isNull(), F.col("net_preleased_beds"))
         .otherwise(F.col("net_preleased_beds") - prev).cast("int").alias("gain"))


DAILY_FLOW_FROM_CUMULATIVE_SQL = f"""
SELECT floorplan_skey, snapshot_date,
  CAST(CASE WHEN lag(net_preleased_beds) OVER w IS NULL THEN net_preleased_beds
       ELSE net_preleased_beds - lag(net_preleased_beds) OVER w END AS INTEGER) AS gain
FROM {_LATEST_DL} d
WINDOW w AS (PARTITION BY floorplan_skey,
                          year(snapshot_date) - CASE WHEN month(snapshot_date) < 8 THEN 1 ELSE 0 END
             ORDER BY snapshot_date)
"""


# --------------------------------------------------------------------------- community daily net

def community_daily_net(spark: SparkSession, root: str) -> DataFrame:
    """Net preleased beds per community and day (sum over its floorplans)."""
    daily = latest_daily_leasing(spark, root, ["community_skey", "net_preleased_beds"])
    return (daily.groupBy("community_skey", F.col("snapshot_date").alias("date"))
                 .agg(F.sum("net_preleased_beds").cast("bigint").alias("net")))


def prior_year_match(spark: SparkSession, root: str) -> DataFrame:
    """Community-day net preleased beds with the prior-year day of equal ISO week
    and weekday, and the day 364 days earlier.

    Both look-ups are equi-joins on derived keys (ISO year - 1, week, weekday;
    date - 364), so Spark plans them as hash or sort-merge joins, never as a
    range or nested-loop join.
    """
    net = community_daily_net(spark, root)
    keyed = net.select("*", D.iso_week_year("date").alias("iy"), F.weekofyear("date").alias("iw"),
                       D.iso_weekday("date").alias("idow"))
    prior = keyed.select("community_skey", (F.col("iy") + 1).alias("iy"), "iw", "idow",
                         F.col("net").alias("prior_net"))
    shifted = net.select("community_skey", F.date_add("date", 364).alias("date"), F.col("net").alias("shift_364"))
    return (keyed.join(prior, ["community_skey", "iy", "iw", "idow"], "left")
                 .join(shifted, ["community_skey", "date"], "left")
                 .select("community_skey", "date", "net", "prior_net", "shift_364"))


_COMMUNITY_NET = f"""(SELECT community_skey, snapshot_date AS date, CAST(sum(net_preleased_beds) AS BIGINT) AS net
  FROM {_LATEST_DL} d GROUP BY 1, 2)"""

PRIOR_YEAR_MATCH_SQL = f"""
WITH n AS {_COMMUNITY_NET}
SELECT a.community_skey, a.date, a.net, b.net AS prior_net, c.net AS shift_364
FROM n a
LEFT JOIN n b ON a.community_skey = b.community_skey AND isoyear(b.date) = isoyear(a.date) - 1
  AND weekofyear(b.date) = weekofyear(a.date) AND isodow(b.date) = isodow(a.date)
LEFT JOIN n c ON a.community_skey = c.community_skey AND c.date = a.date - 364
"""


# --------------------------------------------------------------------------- status change tracking

def status_change_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Sunday) traffic-light status per community from the variance to
    the prior year, with a change flag within the academic year and the date of
    the last change."""
    net = community_daily_net(spark, root)
    sundays = net.filter(F.dayofweek("date") == 1)
    prior = net.select("community_skey", F.date_add("date", 364).alias("date"), F.col("net").alias("net_py"))
    s = sundays.join(prior, ["community_skey", "date"], "left")
    var_py = safe_div(F.col("net") - F.col("net_py"), F.col("net_py"))
    s = s.select("community_skey", F.col("date").alias("week_end"), var_py.alias("var_py"))
    s = s.withColumn("status", F.when(F.col("var_py") < -0.10, "Red").when(F.col("var_py") < -0.05, "Yellow")
                     .otherwise("Green"))
    w = Window.partitionBy("community_skey", D.academic_year_start("week_end")).orderBy("week_end")
    prev = F.lag("status").over(w)
    s = s.withColumn("changed", F.when(prev.isNull() | (prev != F.col("status")), 1).otherwise(0))
    w2 = Window.partitionBy("community_skey").orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("community_skey", "week_end", "var_py", "status", "changed",
                    F.max(F.when(F.col("changed") == 1, F.col("week_end"))).over(w2).alias("last_change"))


STATUS_CHANGE_TRACKING_SQL = f"""
WITH n AS {_COMMUNITY_NET},
s AS (
  SELECT a.community_skey, a.date AS week_end, (a.net - b.net) / nullif(b.net, 0) AS var_py
  FROM n a LEFT JOIN n b ON a.community_skey = b.community_skey AND b.date = a.date - 364
  WHERE dayofweek(a.date) = 0
), t AS (
  SELECT *, CASE WHEN var_py < -0.10 THEN 'Red' WHEN var_py < -0.05 THEN 'Yellow' ELSE 'Green' END AS status
  FROM s
), c AS (
  SELECT *, CASE WHEN lag(status) OVER (PARTITION BY community_skey,
                   year(week_end) - CASE WHEN month(week_end) < 8 THEN 1 ELSE 0 END ORDER BY week_end) IS NULL
              OR lag(status) OVER (PARTITION BY community_skey,
                   year(week_end) - CASE WHEN month(week_end) < 8 THEN 1 ELSE 0 END ORDER BY week_end) <> status
            THEN 1 ELSE 0 END AS changed
  FROM t
)
SELECT community_skey, week_end, var_py, status, CAST(changed AS INTEGER) AS changed,
  max(CASE WHEN changed = 1 THEN week_end END) OVER (PARTITION BY community_skey ORDER BY week_end
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_change
FROM c
"""


# --------------------------------------------------------------------------- weekly normalised features

WEEKLY_FEATURES = ["occupancy_pct", "prelease_pct", "asking_rent", "leased_rate"]
Z_NAMES = {"occupancy_pct": "z_occupancy", "prelease_pct": "z_prelease", "asking_rent": "z_asking_rent",
           "leased_rate": "z_leased_rate"}


def weekly_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means of the daily occupancy, prelease, asking rent and leased rate
    per floorplan (days in September left out)."""
    daily = latest_daily_leasing(spark, root, ["rentable_bed_cnt", "occupied_beds", "net_preleased_beds",
                                               "asking_rent", "signed_rent_total"], by_floorplan=True)
    feats = daily.filter(F.month("snapshot_date") != 9).select(
        "floorplan_skey", D.week_begin("snapshot_date").alias("week_begin"),
        (safe_div("occupied_beds", "rentable_bed_cnt") * 100).alias("occupancy_pct"),
        (safe_div("net_preleased_beds", "rentable_bed_cnt") * 100).alias("prelease_pct"),
        F.col("asking_rent"),
        safe_div("signed_rent_total", "net_preleased_beds").alias("leased_rate"))
    return feats.groupBy("floorplan_skey", "week_begin").agg(*[F.avg(c).alias(c) for c in WEEKLY_FEATURES])


def weekly_normalised_frame(weekly: DataFrame) -> DataFrame:
    w = Window.partitionBy("floorplan_skey")
    zs = [F.coalesce((F.col(c) - F.avg(c).over(w)) / F.nullif(F.stddev_samp(c).over(w), F.lit(0)),
                     F.lit(0.0)).alias(Z_NAMES[c]) for c in WEEKLY_FEATURES]
    return weekly.select("floorplan_skey", "week_begin", *WEEKLY_FEATURES, *zs)


def weekly_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Weekly floorplan features and their z-scores against the floorplan's own
    weekly history (0 when undefined)."""
    return weekly_normalised_frame(weekly_features(spark, root))


WEEKLY_NORMALISED_SQL = f"""
WITH d AS (
  SELECT floorplan_skey, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_begin,
    occupied_beds / nullif(rentable_bed_cnt, 0) * 100 AS occupancy_pct,
    net_preleased_beds / nullif(rentable_bed_cnt, 0) * 100 AS prelease_pct,
    asking_rent, signed_rent_total / nullif(net_preleased_beds, 0) AS leased_rate
  FROM {_LATEST_DL} x WHERE month(snapshot_date) <> 9
), w AS (
  SELECT floorplan_skey, week_begin, avg(occupancy_pct) AS occupancy_pct, avg(prelease_pct) AS prelease_pct,
         avg(asking_rent) AS asking_rent, avg(leased_rate) AS leased_rate
  FROM d GROUP BY 1, 2
)
SELECT floorplan_skey, week_begin, occupancy_pct, prelease_pct, asking_rent, leased_rate,
  coalesce((occupancy_pct - avg(occupancy_pct) OVER f) / nullif(stddev_samp(occupancy_pct) OVER f, 0), 0)
    AS z_occupancy,
  coalesce((prelease_pct - avg(prelease_pct) OVER f) / nullif(stddev_samp(prelease_pct) OVER f, 0), 0)
    AS z_prelease,
  coalesce((asking_rent - avg(asking_rent) OVER f) / nullif(stddev_samp(asking_rent) OVER f, 0), 0)
    AS z_asking_rent,
  coalesce((leased_rate - avg(leased_rate) OVER f) / nullif(stddev_samp(leased_rate) OVER f, 0), 0)
    AS z_leased_rate
FROM w WINDOW f AS (PARTITION BY floorplan_skey)
"""


def standardise_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each of ``columns`` as (x - mean) / sd over all rows, with the population
    sd of the non-null values; null stays null and sd 0 gives 0.

    The means and deviations are one global aggregate (two numbers per column)
    brought back as literals, so the scaling itself is a map-only projection.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif not sd:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*[c for c in df.columns if c not in columns], *out)


def standardise_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly floorplan features scaled to zero mean and unit variance."""
    return standardise_frame(weekly_features(spark, root), WEEKLY_FEATURES)


STANDARDISE_FEATURES_SQL = f"""
WITH d AS (
  SELECT floorplan_skey, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_begin,
    occupied_beds / nullif(rentable_bed_cnt, 0) * 100 AS occupancy_pct,
    net_preleased_beds / nullif(rentable_bed_cnt, 0) * 100 AS prelease_pct,
    asking_rent, signed_rent_total / nullif(net_preleased_beds, 0) AS leased_rate
  FROM {_LATEST_DL} x WHERE month(snapshot_date) <> 9
), w AS (
  SELECT floorplan_skey, week_begin, avg(occupancy_pct) AS occupancy_pct, avg(prelease_pct) AS prelease_pct,
         avg(asking_rent) AS asking_rent, avg(leased_rate) AS leased_rate
  FROM d GROUP BY 1, 2
)
SELECT floorplan_skey, week_begin,
  CASE WHEN stddev_pop(occupancy_pct) OVER () = 0 THEN CASE WHEN occupancy_pct IS NOT NULL THEN 0.0 END
       ELSE (occupancy_pct - avg(occupancy_pct) OVER ()) / stddev_pop(occupancy_pct) OVER () END AS occupancy_pct,
  CASE WHEN stddev_pop(prelease_pct) OVER () = 0 THEN CASE WHEN prelease_pct IS NOT NULL THEN 0.0 END
       ELSE (prelease_pct - avg(prelease_pct) OVER ()) / stddev_pop(prelease_pct) OVER () END AS prelease_pct,
  CASE WHEN stddev_pop(asking_rent) OVER () = 0 THEN CASE WHEN asking_rent IS NOT NULL THEN 0.0 END
       ELSE (asking_rent - avg(asking_rent) OVER ()) / stddev_pop(asking_rent) OVER () END AS asking_rent,
  CASE WHEN stddev_pop(leased_rate) OVER () = 0 THEN CASE WHEN leased_rate IS NOT NULL THEN 0.0 END
       ELSE (leased_rate - avg(leased_rate) OVER ()) / stddev_pop(leased_rate) OVER () END AS leased_rate
FROM w
"""


# --------------------------------------------------------------------------- profile and correlation

def table_profile_frame(df: DataFrame) -> DataFrame:
    """Count, nulls, mean, sample sd, min, approximate quartiles and max of every
    numeric column, computed in one aggregation pass (partial aggregates and
    quantile sketches merge across tasks) and unpivoted to one row per column."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float", "decimal")]
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.count_if(x.isNull()).alias(f"{c}__nulls"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], 10000).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").cast("bigint").alias("count"),
                        F.col(f"{c}__nulls").cast("bigint").alias("nulls"), F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__sd").alias("sd"), F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"),
                        F.col(f"{c}__q")[2].alias("q75"), F.col(f"{c}__max").alias("max"))
               for c in numeric]
    return wide.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def table_profile(spark: SparkSession, root: str, table: str = "daily_leasing") -> DataFrame:
    """Numeric column profile of ``table`` (all rows, repeats included)."""
    return table_profile_frame(read_table(spark, root, table))


CORRELATION_FEATURES = ["leads", "tours", "applications", "approved_leases", "occupied_beds", "asking_rent"]


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of daily leasing features and
    the variance inflation factor of each feature.

    One aggregation pass computes every pairwise correlation on the executors;
    only the k x k matrix (k = number of features) reaches the driver, where the
    inverse of the correlation matrix gives the VIFs (its diagonal equals
    1 / (1 - R2) of each feature regressed on the others with a constant).
    """
    feats = CORRELATION_FEATURES
    daily = latest_daily_leasing(spark, root, feats).na.drop(subset=feats)
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{i}_{j}")
            for i, a in enumerate(feats) for j, b in enumerate(feats) if i < j]
    aggs += [F.stddev_samp(F.col(a).cast("double")).alias(f"sd_{i}") for i, a in enumerate(feats)]
    row = daily.agg(*aggs).collect()[0].asDict()
    k = len(feats)
    corr = np.full((k, k), np.nan)
    for i in range(k):
        sd = row[f"sd_{i}"]
        corr[i, i] = 1.0 if sd not in (None, 0.0) and not np.isnan(sd) else np.nan
        for j in range(i + 1, k):
            v = row[f"{i}_{j}"]
            corr[i, j] = corr[j, i] = np.nan if v is None else v
    vif = [None] * k
    varied = [i for i in range(k) if not np.isnan(corr[i, i])]  # a constant column has no correlations
    if varied and not np.isnan(corr[np.ix_(varied, varied)]).any():
        try:
            inv = np.linalg.inv(corr[np.ix_(varied, varied)])
            for at, i in enumerate(varied):
                vif[i] = float(inv[at, at])
        except np.linalg.LinAlgError:
            pass
    rows = [(a, b, None if np.isnan(corr[i, j]) else float(corr[i, j]), vif[i] if i == j else None)
            for i, a in enumerate(feats) for j, b in enumerate(feats)]
    return spark.createDataFrame(rows, "a string, b string, corr double, vif double")

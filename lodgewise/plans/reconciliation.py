"""Comparing the two leasing feeds: daily snapshots of what is leased, and the rents signed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.sources.tables import read_table


def feed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per floorplan and date the newest figures of both feeds; a struct is null where its feed has no row.

    Both feeds go through one grouping, which also picks the newest load."""
    daily = read_table(spark, root, "daily_leasing", ["floorplan_skey", "snapshot_date", "loaded_at", "new_lease_beds", "net_preleased_beds"])
    signed = read_table(spark, root, "signed_rents", ["floorplan_skey", "snapshot_date", "loaded_at", "new_leases", "gross_preleased_beds"])

    def tagged(df: DataFrame, is_daily: bool, new: str, beds: str) -> DataFrame:
        return df.select("floorplan_skey", F.col("snapshot_date").alias("date"), F.lit(is_daily).alias("is_daily"),
                         F.struct("loaded_at", F.col(new).alias("new"), F.col(beds).alias("beds")).alias("figures"))

    both = tagged(daily, True, "new_lease_beds", "net_preleased_beds").union(tagged(signed, False, "new_leases", "gross_preleased_beds"))
    return both.groupBy("floorplan_skey", "date").agg(F.max(F.when(F.col("is_daily"), F.col("figures"))).alias("daily"),
                                                      F.max(F.when(~F.col("is_daily"), F.col("figures"))).alias("signed"))


def leasing_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Longest runs of days on which a floorplan has the same issue between the feeds.

    A day's issue is the first that applies: no row in both feeds or in one, different
    new leases, or more net than gross preleased beds.  Days without a row in both feeds are
    found as gaps between rows, so no calendar is built."""
    days = feed_days(spark, root)
    new_gap = F.abs(F.col("daily.new") - F.col("signed.new"))
    bed_gap = F.col("daily.beds") - F.col("signed.beds")
    issue = (F.when(F.col("daily").isNull(), "missing in daily_leasing").when(F.col("signed").isNull(), "missing in signed_rents")
              .when(new_gap > 0, "new leases differ").when(bed_gap > 0, "net above gross"))
    series = Window.partitionBy("floorplan_skey").orderBy("date")
    days = days.select("floorplan_skey", "date", issue.alias("issue"), F.when(new_gap > 0, new_gap).when(bed_gap > 0, bed_gap).alias("difference"),
                       F.lead("date").over(series).alias("next_date"))
    span = lambda first, last, what, difference: F.struct(first.alias("first_date"), last.alias("last_date"), what.alias("issue"),
                                                          difference.cast("int").alias("difference"))
    own = span(F.col("date"), F.col("date"), F.col("issue"), F.col("difference"))
    gap = span(F.date_add("date", 1), F.date_sub("next_date", 1), F.lit("missing in both"), F.lit(None))
    spans = days.select("floorplan_skey", F.inline(F.array(own, F.when(F.date_add("date", 1) < F.col("next_date"), gap)))).filter("issue is not null")
    by_date = Window.partitionBy("floorplan_skey").orderBy("first_date")
    goes_on = (F.lag("issue").over(by_date) == F.col("issue")) & (F.date_add(F.lag("last_date").over(by_date), 1) == F.col("first_date"))
    runs = (spans.withColumn("_new", F.when(goes_on, 0).otherwise(1))
                 .withColumn("_run", F.sum("_new").over(by_date)))
    return runs.groupBy("floorplan_skey", "_run").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.first("issue").alias("issue"),
        F.max("difference").alias("max_difference")).select(
        "floorplan_skey", "first_date", "last_date", "issue", (F.datediff("last_date", "first_date") + 1).alias("days"), "max_difference")


SOURCE_RECONCILIATION_SQL = """
WITH d AS (SELECT * FROM daily_leasing QUALIFY row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) = 1),
s AS (SELECT * FROM signed_rents QUALIFY row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) = 1),
span AS (
  SELECT floorplan_skey, min(snapshot_date) AS lo, max(snapshot_date) AS hi
  FROM (SELECT floorplan_skey, snapshot_date FROM d UNION ALL SELECT floorplan_skey, snapshot_date FROM s) GROUP BY 1
), days AS (SELECT floorplan_skey, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
x AS (
  SELECT days.floorplan_skey, date,
    CASE WHEN d.loaded_at IS NULL AND s.loaded_at IS NULL THEN 'missing in both'
         WHEN d.loaded_at IS NULL THEN 'missing in daily_leasing' WHEN s.loaded_at IS NULL THEN 'missing in signed_rents'
         WHEN new_lease_beds <> new_leases THEN 'new leases differ'
         WHEN net_preleased_beds > gross_preleased_beds THEN 'net above gross' END AS issue,
    CASE WHEN new_lease_beds <> new_leases THEN abs(new_lease_beds - new_leases)
         WHEN net_preleased_beds > gross_preleased_beds THEN net_preleased_beds - gross_preleased_beds END AS difference
  FROM days LEFT JOIN d ON d.floorplan_skey = days.floorplan_skey AND d.snapshot_date = date
  LEFT JOIN s ON s.floorplan_skey = days.floorplan_skey AND s.snapshot_date = date
), y AS (
  SELECT *, date - (row_number() OVER (PARTITION BY floorplan_skey, issue ORDER BY date))::INT AS run FROM x WHERE issue IS NOT NULL
)
SELECT floorplan_skey, min(date) AS first_date, max(date) AS last_date, issue, count(*)::INT AS days, max(difference)::INT AS max_difference
FROM y GROUP BY floorplan_skey, issue, run
"""

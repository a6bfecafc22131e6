"""Yearly targets and monthly budgets of the properties, and the rent that reaches a target.

Targets are entered by hand per property and academic year and can be entered
again; the newest entry counts.  Budgets come as ledger lines per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.functions.columns import safe_div
from lodgewise.operators.latest import latest_rows
from lodgewise.plans.inputs import latest_daily_leasing
from lodgewise.sources.tables import read_table

MONDAY = 2  # dayofweek() of Monday


def yearly_targets(spark: SparkSession, root: str) -> DataFrame:
    """The valid entry of each property code and academic year: entered last, then
    with the greatest entry id."""
    entries = read_table(spark, root, "property_entries")
    return latest_rows(entries, ["external_id", "academic_year"], ["entered_at", "entry_id"]).select(
        F.col("external_id").alias("property_cd"), "academic_year", "fall_enrolment", "new_supply_beds", "budgeted_rate",
        "target_occupancy", "target_rent_revenue")


def monthly_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Budgeted occupancy and concessions per property code and month.

    Occupancy is the share of the potential rent that is not budgeted as vacant;
    vacancy lines are negative.  A month may spread an account over several lines.
    Without a potential rent the occupancy is null.
    """
    lines = read_table(spark, root, "budget_lines", ["external_id", "post_month_date", "gl_account_name", "budget_amount"])

    def account(name: str):
        return F.coalesce(F.sum(F.when(F.col("gl_account_name") == name, F.col("budget_amount"))), F.lit(0.0))

    sums = lines.groupBy(F.col("external_id").alias("property_cd"), D.month_start("post_month_date").alias("month_start")).agg(
        account("Rent - Potential").alias("potential"), account("Rent - Vacancy").alias("vacancy"),
        account("Rent - Concessions").alias("budgeted_concessions"))
    return sums.select("property_cd", "month_start", "budgeted_concessions",
                       safe_div(F.col("potential") + F.col("vacancy"), "potential").alias("budgeted_occupancy"))


def required_rate_to_target(spark: SparkSession, root: str) -> DataFrame:
    """Per community and Monday, the average rent that the beds still to lease must
    fetch to reach the academic year's target occupancy and rent revenue, beside
    the rent asked now.

    No bed is left to lease once the occupancy target is met, and the rent is null then.
    A Monday without targets for its academic year has no row.
    """
    days = latest_daily_leasing(spark, root, ["community_skey", "rentable_bed_cnt", "net_preleased_beds", "signed_rent_total",
                                              "asking_rent"])
    beds, asked = F.col("rentable_bed_cnt"), F.col("asking_rent").isNotNull()
    weeks = days.filter(F.dayofweek("snapshot_date") == MONDAY).groupBy("community_skey", F.col("snapshot_date").alias("week_begin")).agg(
        F.sum(beds).cast("bigint").alias("beds"), F.sum("net_preleased_beds").cast("bigint").alias("net_leases"),
        F.sum("signed_rent_total").alias("signed_rent"),
        safe_div(F.sum(F.col("asking_rent") * beds), F.sum(F.when(asked, beds))).alias("asking_rate"))
    codes = read_table(spark, root, "communities", ["community_skey", "property_cd"])
    x = (weeks.withColumn("academic_year", D.academic_year_label("week_begin")).join(codes, "community_skey")
              .join(yearly_targets(spark, root), ["property_cd", "academic_year"]))
    to_lease = F.col("target_occupancy") * F.col("beds") - F.col("net_leases")
    x = x.withColumns({"beds_to_lease": F.when(to_lease < 0, 0.0).otherwise(to_lease),
                       "revenue_to_sign": F.col("target_rent_revenue") - F.col("signed_rent")})
    x = x.withColumn("required_rate", safe_div("revenue_to_sign", "beds_to_lease"))
    year_end = F.date_sub(F.add_months(D.academic_year_start("week_begin"), 12), 1)
    return x.select("community_skey", "week_begin", "academic_year", "beds", "net_leases", "signed_rent", "beds_to_lease",
                    "revenue_to_sign", "required_rate", "asking_rate", (F.col("required_rate") - F.col("asking_rate")).alias("rate_gap"),
                    F.floor(F.datediff(year_end, "week_begin") / 7).cast("int").alias("weeks_left"))


REQUIRED_RATE_SQL = """
WITH d AS (
  SELECT * FROM daily_leasing
  QUALIFY row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT community_skey, snapshot_date AS week_begin, sum(rentable_bed_cnt)::BIGINT AS beds,
    sum(net_preleased_beds)::BIGINT AS net_leases, sum(signed_rent_total) AS signed_rent,
    sum(asking_rent * rentable_bed_cnt) / nullif(sum(CASE WHEN asking_rent IS NOT NULL THEN rentable_bed_cnt END), 0)
      AS asking_rate,
    year(snapshot_date) - (month(snapshot_date) < 8)::INT AS ay
  FROM d WHERE isodow(snapshot_date) = 1 GROUP BY ALL
), t AS (
  SELECT * FROM property_entries
  QUALIFY row_number() OVER (PARTITION BY external_id, academic_year ORDER BY entered_at DESC, entry_id DESC) = 1
), x AS (
  SELECT w.*, t.academic_year, t.target_rent_revenue - signed_rent AS revenue_to_sign,
    CASE WHEN t.target_occupancy * beds - net_leases < 0 THEN 0 ELSE t.target_occupancy * beds - net_leases END AS beds_to_lease
  FROM w JOIN communities c USING (community_skey)
  JOIN t ON t.external_id = c.property_cd AND t.academic_year = ay || '/' || (ay + 1)
)
SELECT community_skey, week_begin, academic_year, beds, net_leases, signed_rent, beds_to_lease, revenue_to_sign,
  revenue_to_sign / nullif(beds_to_lease, 0) AS required_rate, asking_rate,
  revenue_to_sign / nullif(beds_to_lease, 0) - asking_rate AS rate_gap,
  (date_diff('day', week_begin, make_date(ay + 1, 7, 31)) // 7)::INT AS weeks_left
FROM x
"""

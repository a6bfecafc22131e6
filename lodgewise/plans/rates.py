"""Rate and leasing reports that set own communities beside their college market.

* ``weekly_leasing_model``: Sunday rows per community with cumulative leasing,
  rents, prior-week, two-week and prior-year figures, direct and whole market
  prelease now and 52 weeks earlier, and a current-reporting-week flag.
* ``floorplan_rates``: per Monday week, college, community and floorplan, the
  subject's asking rate, new-lease rate, prelease and occupancy next to the
  market of the same bedroom count, with 1- and 52-week changes.
* ``rate_analytics``: per day, community and unit type, cumulative leases and
  rent with weekly, 30-day, 60-day and yearly changes, asking rate, four funnel
  counts with trailing windows, occupancy, sustainable caps and the market.

How they scale: every per-series window is partitioned by floorplan or
community and ordered by a day or week number, so one window partition holds
at most one calendar of rows (hundreds) whatever the table size.  A value
"k days earlier" is read with a range frame of exactly that offset instead of a
self-join, so a missing day gives null rather than the wrong neighbour, and all
frames of one grain share a single sort.  A ``groupBy`` on (series key, period)
after a window partitioned by the series key reuses that partitioning.  Market
figures are grouped aggregates (partial aggregation before the shuffle) at the
(week, college, unit) grain, a frame that grows with weeks and colleges only;
it is joined on its keys and adaptive execution broadcasts it when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.functions.columns import digits_year, safe_div, unit_type
from lodgewise.operators.calendar import carried_forward
from lodgewise.operators.dimensions import resolve_current
from lodgewise.operators.latest import latest_rows_in_series
from lodgewise.operators.merging import join_coalesced
from lodgewise.plans.inputs import distinct_readings, latest_daily_leasing
from lodgewise.plans.risk import weekly_market_share
from lodgewise.plans.targets import monthly_budgets, yearly_targets
from lodgewise.sources.tables import read_table

SUBJECT = "Subject"                 # impact of own properties in the market survey
CURRENT_STATUS = "CURRENT"          # management status of communities still managed
STUDENT_TYPES = ("Student Housing",)
SUNDAY = 1                          # dayofweek() of Sunday
LEAST_CREDIBLE_RATE = 100           # stale market readings carry rates of 0, 1 or 50


# --------------------------------------------------------------------------- shared pieces

def _day(c: str = "date") -> Column:
    return F.unix_date(F.col(c))


def _week(c: str = "week_begin") -> Column:
    return F.floor(F.unix_date(F.col(c)) / 7).cast("int")


def shifted(col: Column | str, w: Window, k: int) -> Column:
    """Value of ``col`` exactly ``k`` order units before the current row (null when
    that row is missing); ``w`` must be ordered by a unique numeric day or week."""
    c = F.col(col) if isinstance(col, str) else col
    return F.max(c).over(w.rangeBetween(-k, -k))


def last_snapshot_day(spark: SparkSession, root: str) -> Column:
    """Date of the newest daily snapshot, as a scalar subquery."""
    return read_table(spark, root, "daily_leasing", ["snapshot_date"]).select(F.max("snapshot_date")).scalar()


def change_within_year(col: str, w: Window, k: int, date_col: str = "date") -> Column:
    """Change of a year-to-date value over the last ``k`` days.  When ``k`` days
    back lies in the previous academic year the value restarted on 1 August, so
    the change is the value itself."""
    same_year = D.academic_year_start(F.date_sub(F.col(date_col), k)) == D.academic_year_start(date_col)
    return F.when(same_year, F.col(col) - shifted(col, w, k)).otherwise(F.col(col))


def community_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each community surrogate key with its business key's current attributes,
    the college in lower case, and the own survey property's distance to campus
    and year built (averaged when a community is surveyed as several properties)."""
    comm = read_table(spark, root, "communities", [
        "community_skey", "community_bkey", "community_name", "property_cd", "college_name", "mgmt_status",
        "property_type", "keystone_reporting_ind", "total_beds", "current_row_ind", "row_effective_date"])
    attrs = ["community_name", "property_cd", "college_name", "mgmt_status", "property_type",
             "keystone_reporting_ind", "total_beds"]
    r = resolve_current(comm, "community_bkey", attrs)
    own = (read_table(spark, root, "market_properties", ["impact", "community_bkey", "miles_to_campus",
                                                         "year_built"])
           .filter((F.col("impact") == SUBJECT) & F.col("community_bkey").isNotNull())
           .groupBy("community_bkey")
           .agg(F.avg("miles_to_campus").alias("proximity_to_campus"),
                F.avg(digits_year("year_built")).alias("vintage")))
    return r.select(
        "community_skey", "community_bkey",
        F.col("current_community_name").alias("community_name"),
        F.col("current_property_cd").alias("property_cd"),
        F.lower(F.trim("current_college_name")).alias("college"), F.col("current_college_name").alias("college_name"),
        F.upper(F.trim("current_mgmt_status")).alias("mgmt_status"),
        F.col("current_property_type").alias("property_type"),
        F.col("current_keystone_reporting_ind").alias("keystone_reporting_ind"),
        F.col("current_total_beds").alias("community_total_beds"),
    ).join(own, "community_bkey", "left")


def _reading_frame(spark: SparkSession, root: str) -> DataFrame:
    """Distinct competitor readings with week, college, unit type and the
    property's distance and vintage."""
    props = read_table(spark, root, "market_properties", ["property_key", "college_name", "impact",
                                                          "miles_to_campus", "year_built"])
    r = distinct_readings(spark, root, ["property_key", "updated", "beds", "baths", "area_sf", "rate",
                                        "total_beds", "prelease", "occupancy"])
    return (r.join(props.filter(F.col("impact") != SUBJECT), "property_key")
             .select("*", F.lower(F.trim("college_name")).alias("college"),
                     D.week_begin(F.to_date("updated")).alias("week_begin"),
                     unit_type("beds", "baths").alias("unit_type")))


def _bed_weighted(c: str) -> Column:
    """sum(c * total_beds) / sum(total_beds) over rows where c is known."""
    return safe_div(F.sum(F.col(c) * F.col("total_beds")), F.sum(F.when(F.col(c).isNotNull(), F.col("total_beds"))))


# --------------------------------------------------------------------------- weekly leasing model

def community_sunday_leasing(spark: SparkSession, root: str) -> DataFrame:
    """Per community and Sunday: summed year-to-date leasing and rent figures.

    A floorplan without a snapshot on a Sunday counts with its last one of the
    academic year."""
    d = latest_daily_leasing(spark, root, [
        "community_skey", "rentable_bed_cnt", "net_preleased_beds", "new_lease_beds",
        "renewal_stay_preleased_beds", "renewal_transfer_preleased_beds", "occupied_beds", "asking_rent",
        "signed_rent_total"], by_floorplan=True)
    d = carried_forward(d, "floorplan_skey", "snapshot_date", last_snapshot_day(spark, root))
    d = d.filter(F.dayofweek("snapshot_date") == SUNDAY)
    beds = F.col("rentable_bed_cnt")
    asked = F.col("asking_rent").isNotNull()
    return d.groupBy("community_skey", F.col("snapshot_date").alias("date")).agg(
        F.sum(beds).cast("bigint").alias("total_beds"),
        F.sum("net_preleased_beds").cast("bigint").alias("net_leases"),
        F.sum("new_lease_beds").cast("bigint").alias("new_leases"),
        F.sum("renewal_stay_preleased_beds").cast("bigint").alias("renewal_stay_leases"),
        F.sum("renewal_transfer_preleased_beds").cast("bigint").alias("renewal_transfer_leases"),
        F.sum("occupied_beds").cast("bigint").alias("occupied_beds"),
        F.sum("signed_rent_total").alias("signed_rent"),
        F.sum(F.col("asking_rent") * beds).alias("_ask_x_beds"),
        F.sum(F.when(asked, beds)).alias("_asked_beds"),
        F.sum(F.col("signed_rent_total") + F.col("asking_rent") * (beds - F.col("net_preleased_beds")))
         .alias("_projected"))


def weekly_leasing_model(spark: SparkSession, root: str, first_academic_year: int | None = None,
                         property_types: tuple[str, ...] = STUDENT_TYPES) -> DataFrame:
    """Sunday rows per current community of the given property types.

    Rents: current asking = bed-weighted asking rent; average leased = signed
    rent over net leases; projected leased = (signed rent + asking rent on the
    beds still open) over the beds with an asking rent.  Weekly net leases are
    the change of year-to-date net leases over 7 days (the value itself across
    the 1 August restart); the prior-year figures are the Sunday 364 days
    earlier.  Market prelease comes from the newest reading of each plan in the
    Monday week closing on the Sunday, for the direct (High impact) and whole
    market of the community's college, now and 52 weeks earlier.  Budgeted occupancy
    and concessions are those of the Sunday's month; the budgeted rate, the target, the
    enrolment and the new supply are those entered for its academic year.  The current
    reporting week is the Sunday closing the last complete week of snapshots.
    """
    s = community_sunday_leasing(spark, root)
    w = Window.partitionBy("community_skey").orderBy(_day())
    net = "net_leases"
    weekly = change_within_year(net, w, 7)
    prior_weekly = F.when(D.academic_year_start(F.date_sub("date", 14)) == D.academic_year_start(F.date_sub("date", 7)),
                          shifted(net, w, 7) - shifted(net, w, 14)).otherwise(shifted(net, w, 7))
    py_signed, py_net = shifted("signed_rent", w, 364), shifted(net, w, 364)
    s = s.select(
        "*",
        safe_div("_ask_x_beds", "_asked_beds").alias("current_asking_rent"),
        safe_div("signed_rent", net).alias("average_leased_rent"),
        safe_div("_projected", "_asked_beds").alias("projected_leased_rent"),
        shifted(net, w, 7).alias("prior_week_net_leases"),
        weekly.alias("weekly_net_leases"),
        prior_weekly.alias("prior_week_weekly_net_leases"),
        py_net.alias("prior_year_net_leases"),
        shifted("new_leases", w, 364).alias("prior_year_new_leases"),
        safe_div(py_signed, py_net).alias("prior_year_average_leased_rent"),
    )
    if first_academic_year is not None:
        s = s.filter(D.academic_year_start("date") >= F.make_date(F.lit(first_academic_year), F.lit(8), F.lit(1)))

    attrs = community_attributes(spark, root).filter(F.col("mgmt_status") == CURRENT_STATUS)
    if property_types:
        attrs = attrs.filter(F.col("property_type").isin(*property_types))
    share = weekly_market_share(spark, root)
    now = share.select("college", "week_begin", "direct_preleased", "direct_beds", "market_preleased",
                       "market_beds")
    py = share.select("college", F.date_add("week_begin", 364).alias("week_begin"),
                      *[F.col(c).alias("prior_year_" + c) for c in
                        ("direct_preleased", "direct_beds", "market_preleased", "market_beds")])
    # Sunday closing the last complete week of snapshots (a scalar subquery).
    report_sunday = read_table(spark, root, "daily_leasing", ["snapshot_date"]).select(
        F.date_sub(D.week_begin(F.date_add(F.max("snapshot_date"), 1)), 1)).scalar()

    x = (s.join(attrs, "community_skey")
          .select("*", D.week_begin("date").alias("week_begin"), D.month_start("date").alias("month_start"),
                  D.academic_year_label("date").alias("academic_year"))
          .join(now, ["college", "week_begin"], "left")
          .join(py, ["college", "week_begin"], "left")
          .join(monthly_budgets(spark, root), ["property_cd", "month_start"], "left")
          .join(yearly_targets(spark, root), ["property_cd", "academic_year"], "left"))
    ay = D.academic_year_start("date")
    return x.select(
        "academic_year",
        ay.alias("academic_year_begin"),
        F.date_sub(F.add_months(ay, 12), 1).alias("academic_year_end"),
        "date", "week_begin", F.col("date").alias("week_end"),
        "community_skey", "community_bkey", "community_name", "property_cd", "college", "property_type",
        "proximity_to_campus", "vintage", "total_beds",
        "current_asking_rent", "average_leased_rent", "projected_leased_rent",
        "net_leases", "new_leases", "renewal_stay_leases", "renewal_transfer_leases", "signed_rent",
        "prior_week_net_leases", "weekly_net_leases", "prior_week_weekly_net_leases",
        "prior_year_net_leases", "prior_year_new_leases", "prior_year_average_leased_rent",
        "occupied_beds", safe_div("occupied_beds", "total_beds").alias("occupancy"),
        "direct_preleased", "direct_beds", "market_preleased", "market_beds",
        "prior_year_direct_preleased", "prior_year_direct_beds", "prior_year_market_preleased",
        "prior_year_market_beds",
        safe_div("net_leases", "total_beds").alias("prelease"),
        safe_div("market_preleased", "market_beds").alias("market_prelease"),
        "budgeted_occupancy", "budgeted_concessions", "budgeted_rate", "target_occupancy", "fall_enrolment", "new_supply_beds",
        F.when(F.col("date") == report_sunday, "Y").otherwise("N").alias("current_week_ind"),
    )


# --------------------------------------------------------------------------- floorplan rates

def floorplan_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per floorplan and Monday week: the week's last snapshot values, the
    week's flows recovered from year-to-date values, and the week's leads."""
    d = latest_daily_leasing(spark, root, [
        "community_skey", "rentable_bed_cnt", "net_preleased_beds", "new_lease_beds", "occupied_beds",
        "asking_rent", "signed_rent_total", "leads"], by_floorplan=True)
    ay = D.academic_year_start("snapshot_date")
    w = Window.partitionBy("floorplan_skey").orderBy("snapshot_date")
    same_year = F.lag(ay).over(w) == ay

    def gain(c: str) -> Column:
        return F.when(same_year, F.col(c) - F.lag(c).over(w)).otherwise(F.col(c))

    g = d.select("*", gain("net_preleased_beds").alias("_net_gain"), gain("new_lease_beds").alias("_new_gain"),
                 gain("signed_rent_total").alias("_rent_gain"))
    last = ["community_skey", "rentable_bed_cnt", "net_preleased_beds", "new_lease_beds", "occupied_beds",
            "asking_rent", "signed_rent_total"]
    return g.groupBy("floorplan_skey", D.week_begin("snapshot_date").alias("week_begin")).agg(
        *[F.max_by(c, "snapshot_date").alias(c) for c in last],
        F.sum("_net_gain").alias("week_net_leases"),
        F.sum("_new_gain").alias("week_new_leases"),
        F.sum("_rent_gain").alias("week_signed_rent"),
        F.sum("leads").cast("bigint").alias("weekly_leads"))


def signed_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per floorplan and Monday week: the new leases signed in it and their rent, and
    the average rent of all new leases signed in the academic year so far.

    The week's figures are gains of year-to-date values, which restart on 1 August; the
    first snapshot of a floorplan shows no gain."""
    raw = read_table(spark, root, "signed_rents", ["floorplan_skey", "snapshot_date", "loaded_at", "community_skey", "new_leases",
                                                   "new_lease_rent"])
    s = latest_rows_in_series(raw, "floorplan_skey", ["snapshot_date"], "loaded_at")
    w = Window.partitionBy("floorplan_skey").orderBy("snapshot_date")
    before = F.lag("snapshot_date").over(w)
    restarted = D.academic_year_start(before) != D.academic_year_start("snapshot_date")

    def gain(c: str) -> Column:
        return F.when(restarted, F.col(c)).otherwise(F.col(c) - F.lag(c).over(w))

    s = s.select("*", gain("new_leases").alias("_leases"), gain("new_lease_rent").alias("_rent"))
    return s.groupBy("floorplan_skey", D.week_begin("snapshot_date").alias("week_begin")).agg(
        F.max_by("community_skey", "snapshot_date").alias("community_skey"),
        F.sum("_leases").cast("bigint").alias("new_leases"), F.sum("_rent").alias("new_lease_rent"),
        safe_div(F.max_by("new_lease_rent", "snapshot_date"), F.max_by("new_leases", "snapshot_date")).alias("new_lease_rate"))


def market_by_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Competitor market per Monday week, college and bedroom count, with 1- and
    52-week changes of rate and prelease and the 52-week change of occupancy."""
    r = _reading_frame(spark, root)
    credible = F.when(F.col("rate") >= LEAST_CREDIBLE_RATE, F.col("rate"))
    m = r.groupBy("week_begin", "college", F.col("beds").cast("int").alias("beds")).agg(
        F.avg("miles_to_campus").alias("market_proximity"),
        F.avg(digits_year("year_built")).alias("market_vintage"),
        _bed_weighted("area_sf").alias("market_sqft"),
        _bed_weighted("rate").alias("market_rate"),
        F.min("rate").alias("min_market_rate"), F.max("rate").alias("max_market_rate"),
        F.min(credible).alias("lowest_credible_rate"), F.max(credible).alias("highest_credible_rate"),
        F.sum("total_beds").cast("bigint").alias("market_beds"),
        _bed_weighted("prelease").alias("market_prelease"),
        _bed_weighted("occupancy").alias("market_occupancy"))
    w = Window.partitionBy("college", "beds").orderBy(_week())
    return m.select(
        "*",
        (F.col("market_rate") - shifted("market_rate", w, 1)).alias("market_rate_change_1w"),
        (F.col("market_rate") - shifted("market_rate", w, 52)).alias("market_rate_change_52w"),
        (F.col("market_prelease") - shifted("market_prelease", w, 1)).alias("market_prelease_change_1w"),
        (F.col("market_prelease") - shifted("market_prelease", w, 52)).alias("market_prelease_change_52w"),
        (F.col("market_occupancy") - shifted("market_occupancy", w, 52)).alias("market_occupancy_change_52w"))


def floorplan_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weekly subject versus market per college, community and floorplan.

    Subject prelease and occupancy are percentages of rentable beds (as the
    market's are); the new-lease rate is the week's signed rent over the week's
    net leases; weekly new leases that are zero or missing take the largest
    positive week seen so far.  New leases signed and their rent come from the signed
    rents; a week that only one of the two feeds has still gets a row.  Targets are those of
    the property's academic year.  Changes are differences to the week 1 (or 52)
    weeks earlier of the same series, null when that week is missing.
    """
    f = floorplan_weeks(spark, root)
    w = Window.partitionBy("floorplan_skey").orderBy(_week())
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    new = F.col("week_new_leases")
    weekly_new = F.when(new > 0, new).otherwise(F.max(F.when(new > 0, new)).over(so_far))
    f = f.select(
        "*",
        (F.col("net_preleased_beds") * 100 / F.nullif(F.col("rentable_bed_cnt"), F.lit(0))).alias("subject_prelease"),
        (F.col("occupied_beds") * 100 / F.nullif(F.col("rentable_bed_cnt"), F.lit(0))).alias("subject_occupancy"),
        safe_div("week_signed_rent", "week_net_leases").alias("subject_new_lease_rate"),
        weekly_new.alias("subject_weekly_new_leases"))
    f = f.select(
        "*",
        (F.col("asking_rent") - shifted("asking_rent", w, 1)).alias("subject_asking_rate_change_1w"),
        (F.col("subject_new_lease_rate") - shifted("subject_new_lease_rate", w, 1))
         .alias("subject_new_lease_rate_change_1w"),
        (F.col("subject_prelease") - shifted("subject_prelease", w, 1)).alias("subject_prelease_change_1w"),
        (F.col("subject_weekly_new_leases") - shifted("subject_weekly_new_leases", w, 1))
         .alias("subject_weekly_new_leases_change_1w"),
        F.sum("rentable_bed_cnt").over(Window.partitionBy("community_skey", "week_begin"))
         .cast("bigint").alias("total_community_beds"))
    f = f.withColumn("prior_year_ytd_new_leases", shifted("new_lease_beds", w, 52))
    f = join_coalesced(f, signed_weeks(spark, root), ["floorplan_skey", "week_begin"])
    fps = read_table(spark, root, "floorplans", ["floorplan_skey", "floorplan_name", "bedroom_cnt"])
    attrs = community_attributes(spark, root).select("community_skey", "community_name", "college", "college_name", "property_cd")
    targets = yearly_targets(spark, root).select("property_cd", "academic_year", "target_occupancy", "target_rent_revenue")
    ay = D.academic_year_start("week_begin")
    ay_end = F.date_sub(F.add_months(ay, 12), 1)
    m = market_by_bedrooms(spark, root).withColumnRenamed("beds", "bedroom_cnt")
    x = (f.join(fps, "floorplan_skey", "left").join(attrs, "community_skey", "left")
          .join(m, ["week_begin", "college", "bedroom_cnt"], "left")
          .withColumn("academic_year", D.academic_year_label("week_begin")).join(targets, ["property_cd", "academic_year"], "left"))
    return x.select(
        "week_begin", "college", "college_name", ay.alias("academic_year_begin"), ay_end.alias("academic_year_end"),
        F.floor(F.datediff(ay_end, F.col("week_begin")) / 7).cast("int").alias("weeks_left_in_academic_year"),
        "community_skey", "community_name", "total_community_beds", "floorplan_skey", "floorplan_name",
        F.col("bedroom_cnt").alias("beds"),
        F.col("signed_rent_total").alias("ytd_signed_rent"), F.col("new_lease_beds").alias("ytd_new_leases"),
        "market_proximity", "market_vintage", "market_sqft", "market_rate", "market_rate_change_1w",
        "market_rate_change_52w", "min_market_rate", "max_market_rate", "market_beds", "market_prelease",
        "market_prelease_change_1w", "market_prelease_change_52w", "market_occupancy",
        "market_occupancy_change_52w",
        F.col("asking_rent").alias("subject_asking_rate"), "subject_asking_rate_change_1w",
        "subject_new_lease_rate", "subject_new_lease_rate_change_1w",
        "subject_prelease", "subject_prelease_change_1w", "subject_occupancy",
        F.col("subject_weekly_new_leases").cast("bigint").alias("subject_weekly_new_leases"),
        F.col("subject_weekly_new_leases_change_1w").cast("bigint").alias("subject_weekly_new_leases_change_1w"),
        "weekly_leads", "new_leases", "new_lease_rent", "new_lease_rate", "prior_year_ytd_new_leases",
        "lowest_credible_rate", "highest_credible_rate", "target_occupancy", "target_rent_revenue")


# --------------------------------------------------------------------------- rate analytics

FUNNEL = ["leads", "tours", "applications", "approved_leases"]
FUNNEL_NAMES = {"leads": "leads", "tours": "tours", "applications": "apps", "approved_leases": "leases"}
# Trailing frames in days (lower, upper offset); the four-week average of leads
# spans 28 days, that of tours, applications and leases 30 days.
SEVEN_DAYS = (-6, 0)
FOUR_WEEKS = {"leads": (-27, 0), "tours": (-29, 0), "applications": (-29, 0), "approved_leases": (-29, 0)}
ADDITIONAL_FOUR_WEEKS = (-59, -31)
PRIOR_YEAR_SEVEN_DAYS = (-364, -357)
CHANGE_DAYS = {"weekly": 7, "trailing_30_day": 30, "trailing_60_day": 60}
CUMULATIVE = {"total_leases": "net_preleased_beds", "new_leases": "new_lease_beds", "signed_rent": "signed_rent_total"}


def floorplan_day_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per floorplan and day: year-to-date leases and rent with their
    weekly, 30-day, 60-day and yearly changes, the asking rent and its weekly
    change, the four funnel counts, and occupancy.

    A day without a snapshot keeps the last values of the academic year; its
    funnel counts are null."""
    d = latest_daily_leasing(spark, root, [
        "community_skey", "rentable_bed_cnt", "net_preleased_beds", "new_lease_beds",
        "renewal_stay_preleased_beds", "renewal_transfer_preleased_beds", "occupied_beds", "asking_rent",
        "signed_rent_total", *FUNNEL], by_floorplan=True).withColumnRenamed("snapshot_date", "date")
    d = carried_forward(d, "floorplan_skey", "date", last_snapshot_day(spark, root))
    d = d.withColumns({c: F.when(~F.col("is_carried"), F.col(c)) for c in FUNNEL})
    w = Window.partitionBy("floorplan_skey").orderBy(_day())
    cols = []
    for name, src in CUMULATIVE.items():
        for label, k in CHANGE_DAYS.items():
            cols.append(change_within_year(src, w, k).alias(f"{label}_{name}_change"))
        cols.append((F.col(src) - shifted(src, w, 364)).alias(f"yearly_{name}_variance"))
    cols.append((F.col("asking_rent") - shifted("asking_rent", w, 7)).alias("weekly_asking_rate_change"))
    return d.select("*", *cols)


def with_trailing_counts(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Add the trailing sums of the daily funnel counts of each ``keys`` group.

    The frames range over the day number of the group's totals, so a floorplan
    without a snapshot on a day still counts with its other days."""
    w = Window.partitionBy(*keys).orderBy(_day())

    def frame_sum(n: str, lo_hi: tuple[int, int]) -> Column:
        return F.coalesce(F.sum(f"daily_{n}").over(w.rangeBetween(*lo_hi)), F.lit(0)).cast("bigint")

    cols = {}
    for c in FUNNEL:
        n = FUNNEL_NAMES[c]
        cols |= {f"trailing_7_day_{n}": frame_sum(n, SEVEN_DAYS),
                 f"trailing_4_week_average_{n}": frame_sum(n, FOUR_WEEKS[c]) / 4,
                 f"trailing_additional_4_week_average_{n}": frame_sum(n, ADDITIONAL_FOUR_WEEKS) / 4,
                 f"prior_year_trailing_7_day_{n}": frame_sum(n, PRIOR_YEAR_SEVEN_DAYS)}
    return daily.withColumns(cols)


def rate_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate analytics per community and unit type.

    Floorplan-day measures are summed to (day, community, unit type); the asking
    rate is bed-weighted over floorplans with an asking rent.  Sustainable caps
    are the largest day total of year-to-date new and renewal leases of the
    community and unit type.  The market is the competitors' readings of the
    Monday week, college and unit type: total beds and bed-weighted area, rate,
    prelease and occupancy."""
    m = floorplan_day_measures(spark, root)
    fps = read_table(spark, root, "floorplans", ["floorplan_skey", "bedroom_cnt", "bathroom_cnt", "unit_cnt",
                                                 "sqft_per_unit"])
    fps = fps.select("floorplan_skey", unit_type("bedroom_cnt", "bathroom_cnt").alias("unit_type"),
                     "sqft_per_unit", "unit_cnt")
    x = m.join(fps, "floorplan_skey", "left")
    beds = F.col("rentable_bed_cnt")
    measure_cols = [c for c in m.columns if c.startswith(("weekly_", "trailing_", "yearly_", "prior_year_"))
                    and c != "weekly_asking_rate_change"]
    g = x.groupBy("date", "community_skey", "unit_type").agg(
        F.sum("net_preleased_beds").cast("bigint").alias("ytd_total_leases"),
        F.sum("new_lease_beds").cast("bigint").alias("ytd_new_leases"),
        F.sum(F.col("renewal_stay_preleased_beds") + F.col("renewal_transfer_preleased_beds"))
         .cast("bigint").alias("ytd_renewal_leases"),
        F.sum("signed_rent_total").alias("signed_rent"),
        *[F.sum(c).alias(c) for c in measure_cols],
        safe_div(F.sum(F.col("asking_rent") * beds), F.sum(F.when(F.col("asking_rent").isNotNull(), beds)))
         .alias("current_asking_rate"),
        F.avg("weekly_asking_rate_change").alias("weekly_asking_rate_change"),
        *[F.sum(c).cast("bigint").alias(f"daily_{FUNNEL_NAMES[c]}") for c in FUNNEL],
        F.sum(beds).cast("bigint").alias("rentable_bed_cnt"),
        safe_div(F.sum(F.col("sqft_per_unit") * F.col("unit_cnt")),
                 F.sum(F.when(F.col("sqft_per_unit").isNotNull(), beds))).alias("sqft_per_bed"),
        F.sum("occupied_beds").cast("bigint").alias("occupied_beds"))
    g = with_trailing_counts(g, ["community_skey", "unit_type"])
    caps = Window.partitionBy("community_skey", "unit_type")
    g = g.select("*", F.max("ytd_new_leases").over(caps).alias("new_lease_sustainable_cap"),
                 F.max("ytd_renewal_leases").over(caps).alias("renewal_lease_sustainable_cap"))

    r = _reading_frame(spark, root)
    market = r.groupBy("week_begin", "college", "unit_type").agg(
        F.sum("total_beds").cast("bigint").alias("total_market_unit_beds"),
        _bed_weighted("area_sf").alias("avg_market_unit_sqft"),
        _bed_weighted("rate").alias("avg_market_unit_rate"),
        _bed_weighted("prelease").alias("market_unit_prelease"),
        _bed_weighted("occupancy").alias("market_unit_occupancy"))
    attrs = community_attributes(spark, root)
    ay = D.academic_year_start("date")
    y = (g.join(attrs, "community_skey", "left")
          .select("*", D.week_begin("date").alias("week_begin"))
          .join(market, ["week_begin", "college", "unit_type"], "left"))
    head = ["date", ay.alias("academic_year_begin"), F.date_sub(F.add_months(ay, 12), 1).alias("academic_year_end"),
            "week_begin", D.week_end("date").alias("week_end"), "keystone_reporting_ind", "property_type",
            "community_total_beds", "college", "proximity_to_campus", "vintage", "mgmt_status", "property_cd",
            "community_skey", "community_name", "unit_type", "new_lease_sustainable_cap",
            "renewal_lease_sustainable_cap", "total_market_unit_beds", "avg_market_unit_sqft",
            "avg_market_unit_rate", "market_unit_prelease", "market_unit_occupancy"]
    tail = ["ytd_total_leases", "ytd_new_leases", "ytd_renewal_leases", "signed_rent", *measure_cols,
            *[c for c in g.columns if "trailing_" in c and c not in measure_cols], "weekly_asking_rate_change", "current_asking_rate",
            *[f"daily_{FUNNEL_NAMES[c]}" for c in FUNNEL], "rentable_bed_cnt", "sqft_per_bed", "occupied_beds"]
    return y.select(*head, *tail)

"""How new leases answer to the asked rent, and the rent to ask.

The rows are floorplan weeks with the floorplan's own rates and occupancy beside its
market.  Categories are kept as codes; the mapping goes with the rows and turns codes back into
their text in the results.  The rows are written once, so each fitting step reads them
instead of running the reports again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.ml.models import SEED, regression_metrics_frame
from lodgewise.plans.rates import floorplan_rates
from lodgewise.sources.sinks import write_table

# Figures that must be known, by the name of their column in the floorplan rates.
KNOWN_FIGURES = {"subject_asking_rate": "asking_rate", "new_lease_rate": "new_lease_rate", "subject_prelease": "prelease",
                 "subject_occupancy": "occupancy", "market_rate": "market_rate", "market_prelease": "market_prelease",
                 "market_occupancy": "market_occupancy"}
CATEGORIES = ["college", "community_name", "floorplan_name", "semester"]
CALENDAR = ["year", "month", "day", "days_left"]
FEATURES = [*KNOWN_FIGURES.values(), "bedrooms", *CALENDAR, *[f"{c}_code" for c in CATEGORIES]]
RATE_STEPS = 100


def held_out_fifth(series: str, order: str) -> Column:
    """True for a random fifth of each series, the same on every run.

    The rows of a series are put in a random order and every fifth is taken, from a
    start that differs by series, so the share stays near a fifth at every size."""
    shuffled = Window.partitionBy(series).orderBy(F.xxhash64(series, order, F.lit(SEED)), order)
    return (F.row_number().over(shuffled) + F.pmod(F.xxhash64(series), F.lit(5))) % 5 == 0


def rate_response_rows(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Floorplan weeks in which the new leases and all figures are known, with coded
    categories, and the texts of each category in the order of their codes."""
    week = F.col("week_begin")
    year_end = F.date_sub(F.add_months(D.academic_year_start(week), 12), 1)
    rows = (floorplan_rates(spark, root).filter(F.col("new_leases").isNotNull()).na.drop(subset=list(KNOWN_FIGURES))
            .select("floorplan_skey", "week_begin", F.col("college_name").alias("college"), "community_name", "floorplan_name",
                    D.semester(week).alias("semester"), F.col("beds").cast("double").alias("bedrooms"),
                    F.year(week).alias("year"), F.month(week).alias("month"), F.dayofmonth(week).alias("day"),
                    F.datediff(year_end, week).alias("days_left"),
                    *[F.col(c).cast("double").alias(name) for c, name in KNOWN_FIGURES.items()],
                    "lowest_credible_rate", "highest_credible_rate", F.col("new_leases").cast("double").alias("new_leases"))
            .na.fill(-1.0, ["bedrooms"])
            .withColumn("is_held_out", held_out_fifth("floorplan_skey", "week_begin")))
    rows = write_table(rows, "rate_response_weeks", root)
    codes = [f"{c}_code" for c in CATEGORIES]
    coder = StringIndexer(inputCols=CATEGORIES, outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep").fit(rows)
    # Adding 0 drops the mark of a category: trees then split codes by size, whatever their number.
    coded = coder.transform(rows).withColumns({c: F.col(c) + F.lit(0.0) for c in codes}).drop(*CATEGORIES)
    return coded, {c: list(texts) for c, texts in zip(CATEGORIES, coder.labelsArray)}


def decoded(category: str, mapping: dict[str, list[str]]) -> Column:
    """Text of a category from its code; a code beyond the mapping stands for a missing text."""
    if not mapping[category]:
        return F.lit(None).cast("string").alias(category)
    return F.get(F.lit(mapping[category]), F.col(f"{category}_code").cast("int")).alias(category)


def fit_rate_response(rows: DataFrame) -> PipelineModel:
    """Boosted trees of the week's new leases, from the rows that are not held out."""
    trees = GBTRegressor(featuresCol="features", labelCol="new_leases", maxIter=60, maxDepth=5, stepSize=0.1,
                         subsamplingRate=0.8, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(rows.filter("not is_held_out"))


def price_elasticity_predictions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Predictions of the held-out weeks and their errors beside those of the training mean, both written."""
    rows, mapping = rate_response_rows(spark, root)
    scored = fit_rate_response(rows).transform(rows.filter("is_held_out"))
    actual, predicted = F.col("new_leases"), F.col("prediction")
    written = write_table(scored.select(
        "floorplan_skey", "week_begin", *[decoded(c, mapping) for c in CATEGORIES], F.col("days_left").cast("int").alias("days_left"),
        "asking_rate", actual.alias("actual"), predicted.alias("predicted"), (actual - predicted).alias("residual")),
        "price_elasticity_timeseries", root)
    mean = rows.filter("not is_held_out").agg(F.avg("new_leases")).first()[0]
    runs = written.select(F.lit("boosted_trees").alias("run"), "actual", "predicted").union(
        written.select(F.lit("train_mean"), "actual", F.lit(mean).cast("double")))
    return written, write_table(regression_metrics_frame(runs), "price_elasticity_metrics", root)


def price_elasticity_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted new leases and the residual of each held-out floorplan week."""
    return price_elasticity_predictions(spark, root)[0]


def rate_grid(rows: DataFrame) -> DataFrame:
    """The newest row of each floorplan, once for each rate ``i`` between the lowest and
    the highest credible market rate; once when they are equal, not at all without one."""
    newest = Window.partitionBy("floorplan_skey").orderBy(F.desc("week_begin"))
    low, high = F.col("lowest_credible_rate"), F.col("highest_credible_rate")
    last = F.when(high > low, RATE_STEPS - 1).otherwise(0)
    return (rows.withColumn("_newest", F.row_number().over(newest)).filter("_newest = 1").drop("_newest").filter(low.isNotNull())
                .select("*", F.explode(F.sequence(F.lit(0), last)).alias("i"))
                .withColumn("rate", low + F.col("i") * (high - low) * F.lit(0.01)))


def recommend(scored: DataFrame) -> DataFrame:
    """Mark the rate with the greatest expected rent of each floorplan, the lowest such rate on ties.

    ``scored`` has the columns floorplan_skey, i, rate and predicted_leases."""
    best = Window.partitionBy("floorplan_skey").orderBy(F.desc("expected_rent"), "rate", "i")
    return (scored.withColumn("expected_rent", F.col("rate") * F.col("predicted_leases"))
                  .withColumn("recommended", F.row_number().over(best) == 1))


def rate_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Expected weekly rent from new leases over the market's range of rates, with the
    recommended rate of each floorplan."""
    rows, _ = rate_response_rows(spark, root)
    options = rate_grid(rows).withColumnRenamed("asking_rate", "current_rate").withColumn("asking_rate", F.col("rate"))
    scored = fit_rate_response(rows).transform(options).withColumn("predicted_leases", F.greatest("prediction", F.lit(0.0)))
    out = recommend(scored).select("floorplan_skey", F.col("i").cast("int").alias("i"), "week_begin", "current_rate", "rate",
                                   "predicted_leases", "expected_rent", "recommended")
    return write_table(out, "recommended_rates", root)

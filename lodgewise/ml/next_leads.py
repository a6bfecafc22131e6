"""Forecast of the coming week's leads per community and unit type, by a model that is stored and loaded again.

The pipeline takes rate analytics rows as they are.  Its first stage makes the
calendar features, missing figures become a number far below all others, and communities and
unit types are replaced by their mean leads, so those that training never saw are
scored too.  Every stage works row by row.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.ml.models import SEED, regression_metrics_frame, stored_for_fits
from lodgewise.plans.rates import SUNDAY, last_snapshot_day, rate_analytics
from lodgewise.session import ensure_work_dir, table_path
from lodgewise.sources.sinks import write_table

TEST_FROM = dt.date(2024, 7, 1)  # Sundays whose coming week ends before this day train
KEY = ["community_skey", "unit_type", "date"]
FUNNEL = ["leads", "tours", "apps", "leases"]
GAINS = [f"{span}_{what}" for what in ("total_leases", "new_leases", "signed_rent")
         for span in ("weekly", "trailing_30_day", "trailing_60_day")]
# What a Sunday's row knows: funnel, leases, rent, occupancy and market.  The sustainable caps look ahead and are left out.
FIGURES = [
    *[f"daily_{c}" for c in FUNNEL],
    *[f"{span}_{c}" for span in ("trailing_7_day", "trailing_4_week_average", "trailing_additional_4_week_average",
                                 "prior_year_trailing_7_day") for c in FUNNEL],
    "ytd_total_leases", "ytd_new_leases", "ytd_renewal_leases", "signed_rent", *[f"{g}_change" for g in GAINS],
    "current_asking_rate", "weekly_asking_rate_change", "rentable_bed_cnt", "sqft_per_bed", "occupied_beds",
    "total_market_unit_beds", "avg_market_unit_sqft", "avg_market_unit_rate", "market_unit_prelease", "market_unit_occupancy"]
MISSING = -1e9
SMOOTHING = 20.0  # rows' worth of weight that the overall mean has in a category's mean


class CalendarFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``month`` and ``academic_week`` (weeks since 1 August, modulo 52) of a date column."""

    @keyword_only
    def __init__(self, *, inputCol: str = "date"):
        super().__init__()
        self._set(inputCol=inputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        day = self.getInputCol()
        return dataset.withColumns({"month": F.month(day).cast("double"), "academic_week": D.academic_week(day).cast("double")})


class CategoryMeans(Estimator, HasInputCol, HasOutputCol, HasLabelCol):
    """Replaces a category by its mean label, drawn towards the overall mean when it has few rows.

    The means are a table that is joined, so any number of categories will do."""

    @keyword_only
    def __init__(self, *, inputCol: str, outputCol: str, labelCol: str):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> CategoryMeansModel:
        ensure_work_dir(dataset.sparkSession)
        label, n = F.col(self.getLabelCol()), F.count(self.getLabelCol())
        overall = dataset.agg(F.avg(label)).first()[0]
        share = n / (n + SMOOTHING)
        means = (dataset.groupBy(F.col(self.getInputCol()).alias("category")).agg(F.avg(label).alias("own"), share.alias("share"))
                 .select("category", (F.col("share") * F.col("own") + (1 - F.col("share")) * overall).alias("mean")))
        model = CategoryMeansModel(means.coalesce(1).checkpoint(), overall)
        return self._copyValues(model)


class CategoryMeansModel(Model, HasInputCol, HasOutputCol, HasLabelCol, MLWritable, MLReadable):
    """The fitted means; a category that training never saw gets the overall mean."""

    def __init__(self, means: DataFrame, overall: float):
        super().__init__()
        self.means, self.overall = means, overall

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = F.broadcast(self.means.select(F.col("category").alias("_category"), F.col("mean").alias("_mean")))
        joined = dataset.join(means, F.col(self.getInputCol()).eqNullSafe(F.col("_category")), "left")
        return joined.withColumn(self.getOutputCol(), F.coalesce("_mean", F.lit(self.overall))).drop("_category", "_mean")

    def write(self) -> MLWriter:
        return _MeansWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _MeansReader()


class _MeansWriter(MLWriter):
    def __init__(self, model: CategoryMeansModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"overall": self.model.overall})
        self.model.means.write.parquet(f"{path}/means")


class _MeansReader(MLReader):
    def load(self, path: str) -> CategoryMeansModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = CategoryMeansModel(self.sparkSession.read.parquet(f"{path}/means"), metadata["overall"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def sunday_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rate analytics rows of Sundays with a unit type, and in ``actual`` the leads of the seven days after.

    ``actual`` is null when the snapshots end within those days.  The rows are
    written once, so training and scoring see equal figures."""
    ahead = Window.partitionBy("community_skey", "unit_type").orderBy(F.unix_date("date")).rangeBetween(1, 7)
    rows = rate_analytics(spark, root).filter(F.col("unit_type").isNotNull())
    rows = rows.withColumn("actual", F.coalesce(F.sum("daily_leads").over(ahead), F.lit(0)).cast("bigint"))
    rows = rows.filter(F.dayofweek("date") == SUNDAY).withColumn("_last", last_snapshot_day(spark, root))
    rows = rows.withColumns({"actual": F.when(F.date_add("date", 7) <= F.col("_last"), F.col("actual")),
                             "is_test": F.date_add("date", 7) >= F.lit(TEST_FROM)}).drop("_last")
    return stored_for_fits(rows, "rate_analytics_sundays", root)


def fit_lead_model(rows: DataFrame) -> PipelineModel:
    """Boosted trees of the coming week's leads, from the training Sundays."""
    known = ", ".join(f"coalesce(cast({c} AS double), {MISSING:.0f}D) AS known_{c}" for c in [*FIGURES, "month", "academic_week"])
    stages = [
        CalendarFeatures(inputCol="date"),
        SQLTransformer(statement=f"SELECT *, {known} FROM __THIS__"),
        CategoryMeans(inputCol="community_skey", outputCol="known_community", labelCol="actual"),
        CategoryMeans(inputCol="unit_type", outputCol="known_unit_type", labelCol="actual"),
        VectorAssembler(inputCols=[f"known_{c}" for c in [*FIGURES, "month", "academic_week", "community", "unit_type"]],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="actual", maxIter=50, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=SEED)]
    return Pipeline(stages=stages).fit(rows.filter("not is_test and actual is not null"))


def next_week_leads_forecast(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The forecast, and its test errors beside those of the training mean and of the last week's leads; both are written."""
    rows = sunday_rows(spark, root)
    scored = fit_lead_model(rows).transform(rows)
    written = write_table(scored.select(*KEY, "actual", F.when(F.col("is_test"), F.col("prediction")).alias("predicted"), "is_test",
                                        F.col("trailing_7_day_leads").cast("double").alias("last_week")), "next_week_leads", root)
    mean = rows.filter("not is_test").agg(F.avg("actual")).first()[0]
    guesses = {"boosted_trees": F.col("predicted"), "train_mean": F.lit(mean).cast("double"), "last_week": F.col("last_week")}
    runs = written.filter("is_test").select("actual", F.explode(F.create_map(*[x for n, g in guesses.items() for x in (F.lit(n), g)]))
                                            .alias("run", "predicted"))
    return written.drop("last_week"), write_table(regression_metrics_frame(runs), "next_week_leads_metrics", root)


def next_week_leads(spark: SparkSession, root: str) -> DataFrame:
    """Leads of the week after each Sunday, forecast for all Sundays after the training span."""
    return next_week_leads_forecast(spark, root)[0]


def train_and_store(rows: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Fit the lead model, store it whole, and return its folder and its predictions for the test rows."""
    spark = rows.sparkSession
    model = fit_lead_model(rows)
    folder = f"{table_path(spark, 'next_week_leads_model', root)}/{time.time_ns():020d}"
    model.write().save(folder)
    return folder, write_table(model.transform(rows.filter("is_test")).select(*KEY, F.col("prediction").alias("predicted_in_training")),
                               "next_week_leads_in_training", root)


def score_with_stored(rows: DataFrame, folder: str) -> DataFrame:
    """Predictions for rate analytics rows by a stored lead model; nothing is fitted."""
    return PipelineModel.load(folder).transform(rows).select(*KEY, F.col("prediction").alias("predicted"))


def stored_lead_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the test Sundays before the model was stored and after it was loaded."""
    rows = sunday_rows(spark, root)
    folder, before = train_and_store(rows, root)
    after = score_with_stored(rows.filter("is_test").drop("actual", "is_test"), folder)
    return write_table(before.join(after, KEY), "stored_lead_model_scores", root)

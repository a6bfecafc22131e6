import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgewise.ml import next_leads as N


@pytest.fixture(scope="module")
def rows(spark, sf):
    return N.sunday_rows(spark, sf)


@pytest.fixture(scope="module")
def stored(rows, sf):
    return N.train_and_store(rows, sf)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_forecast_beats_the_training_mean(spark, sf, odd, which):
    forecast, report = N.next_week_leads_forecast(spark, sf if which == "sf" else odd)
    pdf, report = forecast.toPandas(), report.toPandas().set_index("run")
    assert report.loc["boosted_trees", "rmse"] < report.loc["train_mean", "rmse"] and "last_week" in report.index
    assert not pdf.duplicated(N.KEY).any() and pdf["unit_type"].notna().all()
    assert pdf.loc[pdf["is_test"], "predicted"].notna().all() and pdf.loc[~pdf["is_test"], "predicted"].isna().all()
    assert pdf.loc[pdf["date"] == pdf["date"].max(), "actual"].isna().all()
    assert pdf.loc[~pdf["is_test"], "date"].max() == dt.date(2024, 6, 23)


def test_actual_is_the_sum_of_the_seven_days_after(rows, sf):
    d = pd.read_parquet(os.path.join(sf, "daily_leasing.parquet")).sort_values("loaded_at").drop_duplicates(["floorplan_skey", "snapshot_date"], keep="last")
    f = pd.read_parquet(os.path.join(sf, "floorplans.parquet")).dropna(subset=["bathroom_cnt"])
    d = d.merge(f[["floorplan_skey", "bedroom_cnt", "bathroom_cnt"]], on="floorplan_skey")
    d["unit_type"] = d["bedroom_cnt"].astype(int).astype(str) + "BR/" + d["bathroom_cnt"].astype(float).astype(str) + "BA"
    d["snapshot_date"] = pd.to_datetime(d["snapshot_date"])
    for r in rows.orderBy(F.xxhash64(*N.KEY)).limit(40).select(*N.KEY, "actual").collect():
        day = pd.Timestamp(r["date"])
        near = d[(d["community_skey"] == r["community_skey"]) & (d["unit_type"] == r["unit_type"]) & (d["snapshot_date"] > day)
                 & (d["snapshot_date"] <= day + pd.Timedelta(days=7))]
        assert r["actual"] == (near["leads"].sum() if day + pd.Timedelta(days=7) <= d["snapshot_date"].max() else None)


def test_later_data_does_not_change_the_figures(spark, sf, rows, tmp_path):
    cut = dt.date(2024, 9, 1)
    for name in os.listdir(sf):
        column = {"daily_leasing.parquet": "snapshot_date", "market_readings.parquet": "updated", "signed_rents.parquet": "snapshot_date"}.get(name)
        if column:
            df = spark.read.parquet(os.path.join(sf, name))
            df.filter(F.to_date(column) <= F.lit(cut)).write.parquet(str(tmp_path / name))
        else:
            os.symlink(os.path.join(sf, name), tmp_path / name)
    figures = [*N.KEY, *[F.round(F.col(c).cast("double"), 6).alias(c) for c in N.FIGURES]]
    whole = rows.filter(F.col("date") <= F.lit(cut)).select(*figures)
    early = N.sunday_rows(spark, str(tmp_path)).select(*figures)
    assert early.count() == whole.count() and early.exceptAll(whole).count() == 0


def test_loaded_model_predicts_the_same(rows, stored):
    folder, before = stored
    both = before.join(N.score_with_stored(rows.filter("is_test").drop("actual", "is_test"), folder), N.KEY).toPandas()
    assert len(both) == rows.filter("is_test").count() and (both["predicted"] - both["predicted_in_training"]).abs().max() < 1e-9


def test_unseen_categories_and_missing_figures_are_scored_alone(rows, stored):
    some = rows.filter("is_test").orderBy(*N.KEY).limit(5)
    strange = some.withColumns({c: F.lit(None).cast(some.schema[c].dataType) for c in N.FIGURES}
                               | {"community_skey": F.lit(987_654).cast("bigint"), "unit_type": F.lit("9BR/9.0BA")})
    together = {tuple(r)[:3]: r["predicted"] for r in N.score_with_stored(some.union(strange.limit(1)), stored[0]).collect()}
    assert len(together) == 6 and all(abs(v) < 1e6 for v in together.values())
    alone = N.score_with_stored(some.limit(1), stored[0]).first()
    assert together[tuple(alone)[:3]] == alone["predicted"]


def test_means_of_many_categories_are_stored_and_joined(spark, tmp_path):
    rows = spark.range(12_000).selectExpr("id % 4000 AS place", "CAST(id % 7 AS double) AS actual")
    model = N.CategoryMeans(inputCol="place", outputCol="mean", labelCol="actual").fit(rows)
    model.write().save(str(tmp_path / "means"))
    known = rows.toPandas()
    overall = known["actual"].mean()
    want = known.groupby("place")["actual"].agg(lambda y: (y.sum() + N.SMOOTHING * overall) / (len(y) + N.SMOOTHING))
    asked = spark.createDataFrame([(5,), (3999,), (4000,), (None,)], "place long")
    for m in (model, N.CategoryMeansModel.load(str(tmp_path / "means"))):
        got = {r["place"]: r["mean"] for r in m.transform(asked).collect()}
        assert got == pytest.approx({5: want[5], 3999: want[3999], 4000: overall, None: overall})
        assert "CASE WHEN" not in m.transform(asked)._jdf.queryExecution().toString()

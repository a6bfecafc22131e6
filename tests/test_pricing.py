import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgewise.ml import pricing as P


@pytest.fixture(scope="module")
def elasticity(spark, sf):
    return P.price_elasticity_predictions(spark, sf)


def test_held_out_error_beats_the_training_mean(elasticity):
    report = elasticity[1].toPandas().set_index("run")
    assert report.loc["boosted_trees", "rmse"] < report.loc["train_mean", "rmse"]
    assert {"mse", "mae", "r2"} <= set(report.columns)


def test_a_fifth_is_held_out_with_residuals_and_readable_names(spark, sf, elasticity):
    pdf = elasticity[0].toPandas()
    n = P.rate_response_rows(spark, sf)[0].count()
    assert 0.18 < len(pdf) / n < 0.22 and not pdf.duplicated(["floorplan_skey", "week_begin"]).any()
    assert np.allclose(pdf["actual"] - pdf["predicted"], pdf["residual"])
    floorplans = pd.read_parquet(os.path.join(sf, "floorplans.parquet")).set_index("floorplan_skey")["floorplan_name"]
    assert (pdf["floorplan_name"].to_numpy() == floorplans.loc[pdf["floorplan_skey"]].to_numpy()).all()
    assert set(pdf["college"]) <= set(pd.read_parquet(os.path.join(sf, "communities.parquet"))["college_name"])
    month = pd.to_datetime(pdf["week_begin"]).dt.month
    assert (pdf["semester"] == np.where(month < 6, "Spring", np.where(month < 9, "Summer", "Fall"))).all()
    assert pdf["days_left"].between(0, 365).all()


def test_same_rows_are_held_out_on_every_run(spark):
    rows = spark.range(2000).select((F.col("id") % 20).alias("s"), F.col("id").alias("w"))
    held = [{r["w"] for r in rows.repartition(n).filter("true").withColumn("h", P.held_out_fifth("s", "w")).filter("h").collect()} for n in (1, 7)]
    assert held[0] == held[1] and len(held[0]) == 400


def test_missing_category_text_is_decoded_as_null(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "college_code double")
    assert [r[0] for r in rows.select(P.decoded("college", {"college": ["A", "B"]})).collect()] == ["A", "B", None]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_recommended_rate_is_the_best_of_the_grid(spark, sf, odd, which):
    got = P.rate_recommendation(spark, sf if which == "sf" else odd).toPandas()
    assert len(got) and not got.duplicated(["floorplan_skey", "i"]).any() and (got["predicted_leases"] >= 0).all()
    assert np.allclose(got["expected_rent"], got["rate"] * got["predicted_leases"])
    for _, g in got.groupby("floorplan_skey"):
        assert sorted(g["i"]) == list(range(len(g))) and len(g) in (1, 100)
        best = max(g.itertuples(), key=lambda r: (r.expected_rent, -r.rate))
        assert g.loc[g["recommended"], "i"].tolist() == [best.i]


def test_grid_and_ties(spark):
    rows = spark.createDataFrame([(1, 5, 1.0, 2.0), (1, 6, 200.0, 400.0), (2, 6, 300.0, 300.0), (3, 6, None, None)],
                                 "floorplan_skey int, week_begin int, lowest_credible_rate double, highest_credible_rate double")
    grid = P.rate_grid(rows).toPandas()
    assert grid.groupby("floorplan_skey")["i"].count().to_dict() == {1: 100, 2: 1}
    assert grid["rate"].min() == 200.0 and np.isclose(grid.query("floorplan_skey == 1")["rate"].max(), 398.0)
    flat = spark.createDataFrame([(1, 0, 100.0, 4.0), (1, 1, 200.0, 2.0), (1, 2, 50.0, 1.0)], "floorplan_skey int, i int, rate double, predicted_leases double")
    assert [r["i"] for r in P.recommend(flat).filter("recommended").collect()] == [0]

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from lodgewise.operators.fitting import groups_to_fit


def test_small_groups_are_fitted_in_many_tasks(spark):
    def where(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"series": [pdf.series.iloc[0]], "n": [len(pdf)], "task": [TaskContext.get().partitionId()]})

    rows = spark.range(2000).select((F.col("id") % 100).alias("series"))
    got = groups_to_fit(rows, "series").applyInPandas(where, "series long, n long, task int").toPandas()
    assert sorted(got.series) == list(range(100)) and (got.n == 20).all()
    assert got.task.nunique() >= spark.sparkContext.defaultParallelism

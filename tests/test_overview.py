import numpy as np
import pytest

from lodgewise.ml import clustering
from lodgewise.series import forecast
from tests.oracle import duck_query


def test_monthly_holt_winters_reaches_the_least_error(spark, tiny):
    got = forecast.monthly_holt_winters(spark, tiny).toPandas()
    assert (got.groupby("community_skey").size() == 12).all() and len(got)
    monthly = duck_query(tiny, """
        SELECT community_skey, date_trunc('month', snapshot_date) AS m, sum(approved_leases) AS y FROM (
          SELECT * FROM daily_leasing
          QUALIFY row_number() OVER (PARTITION BY floorplan_skey, snapshot_date ORDER BY loaded_at DESC) = 1)
        GROUP BY 1, 2 ORDER BY 1, 2""")
    weights = np.linspace(0, 1, 11)
    for key, rows in list(got.groupby("community_skey"))[:5]:
        y = monthly[monthly.community_skey == key].y.to_numpy(float)
        least = min(forecast._hw_run(y, a, b, g, 12)[0] for a in weights for b in weights for g in weights)
        assert rows.sse.iloc[0] <= 1.001 * least


def test_ward_table_agrees_with_the_clustering(spark, tiny):
    table = clustering.ward_wcss_table(spark, tiny).toPandas()
    three = clustering.community_ward_clustering(spark, tiny).select("community_skey", "wcss_3").distinct().toPandas()
    at_three = table[table.k == 3].merge(three, on="community_skey")
    assert len(at_three) and np.allclose(at_three.wcss, at_three.wcss_3)
    for _, rows in table.groupby("community_skey"):
        assert (np.diff(rows.sort_values("k").wcss) <= 1e-9).all()

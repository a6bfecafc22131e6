import pandas as pd
import pytest

from lodgewise.plans import leasing as LS
from tests.oracle import assert_same, duck_query


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_standardise_matches_sql(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    assert_same(LS.standardise_features(spark, root), duck_query(root, LS.STANDARDISE_FEATURES_SQL),
                key=["floorplan_skey", "week_begin"])

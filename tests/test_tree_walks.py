import math

import numpy as np
import pandas as pd
import pytest
from daycast.models.boosting import Boosting
from daycast.models.tabular import TabularModel
from daycast.plans import subscribers
from tests.support import NAN, collect_sorted_rows

FEATURES = ["a", "b", "c", "unused"]
KEY = "id_for_vendor"


@pytest.fixture(scope="module")
def users(spark):
    rng = np.random.default_rng(3)
    users_pdf = pd.DataFrame(rng.normal(size=(1200, 3)), columns=FEATURES[:3])
    users_pdf.loc[::7, "a"], users_pdf.loc[::50, "b"], users_pdf.loc[::60, "b"] = (
        NAN,
        math.inf,
        -math.inf,
    )
    extra_cols = {
        KEY: users_pdf.index.astype(str),
        "unused": 1.0,
        "subscriber": rng.integers(2, size=len(users_pdf)),
    }
    return spark.createDataFrame(users_pdf.assign(**extra_cols))


def test_top_features_are_selected_without_scoring_every_sample_point(
    spark, learnable_data, monkeypatch
):
    original_predict = TabularModel.predict

    def guarded_predict(self, df, output_col):
        assert "point_no" not in df.columns
        return original_predict(self, df, output_col)

    monkeypatch.setattr(TabularModel, "predict", guarded_predict)
    top_features_df = subscribers.top_features(
        spark, learnable_data, top=3, learner=Boosting(trees=2, depth=3)
    )
    assert collect_sorted_rows(
        top_features_df.select("importance_rank", "feature").distinct(),
        "importance_rank",
    ) == [(1,), (2,), (3,)]

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from daycast.models import packed_boosting
from daycast.models.boosting import Boosting
from daycast.models.tabular import MIN_PACKED_ROWS_KEY, TabularModel, fit_tabular
from tests.support import assert_same_rows

FEATURES = ["kind", "weekday", "weekend", "level", "constant"]


def days(spark, num_rows):
    noise, level = (F.xxhash64("id", F.lit(seed)) / 2.0**63 for seed in (1, 2))
    df = spark.range(num_rows).selectExpr(
        "*", "id % 97 kind", "id % 7 weekday", "int(id % 7 > 4) weekend", "1 constant"
    )
    target = F.when(F.col("kind") < 9, 0).otherwise(
        F.col("kind") % 5 * F.col("weekend") + level * level + noise
    )
    return df.withColumns(
        {
            "level": F.when(F.col("id") % 11 > 0, level),
            "target": target,
            "n": F.col("id") % 3 + 1,
        }
    )


@pytest.mark.parametrize(("weight", "min_leaf_rows"), [(None, 5), ("n", 1)])
def test_packed_boosting_matches_mllib(
    spark, configure, monkeypatch, tmp_path, weight, min_leaf_rows
):
    estimator = Boosting(trees=3, depth=6, bins=128).regressor(min_leaf_rows)
    mllib_model = fit_tabular(
        estimator, days(spark, 9000), FEATURES, "target", ["id"], weight
    )

    configure(MIN_PACKED_ROWS_KEY, "9000")
    monkeypatch.setattr(packed_boosting, "_BINS_PER_JOB", 5000)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed.")
    )
    fit_tabular(estimator, days(spark, 9000), FEATURES, "target", ["id"], weight).save(
        spark, str(tmp_path)
    )
    packed_model = TabularModel.load(spark, str(tmp_path))
    eval_df = days(spark, 12_000)

    assert_same_rows(
        packed_model.predict(eval_df, "predicted"),
        mllib_model.predict(eval_df, "predicted"),
        1e-12,
    )
    assert packed_model.fitted.featureImportances.toArray() == pytest.approx(
        mllib_model.fitted.featureImportances.toArray()
    )


def test_can_pack_rejects_unsupported_estimators(spark):
    unsupported = (
        GBTRegressor(lossType="absolute"),
        GBTRegressor(subsamplingRate=0.5),
        Boosting().classifier(),
    )
    assert packed_boosting.can_pack(GBTRegressor(maxDepth=3)) and not any(
        map(packed_boosting.can_pack, unsupported)
    )

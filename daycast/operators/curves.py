"""Evaluation curves and decision threshold selection for binary classifiers.

All curves are derived from ``threshold_counts``, which aggregates tied scores before sorting and computes
running sums over range partitions. This avoids skew from a very large split or a very common score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.columns import LABEL, SCORE, SPLIT
from daycast.functions.metrics import gmean
from daycast.functions.numeric import is_finite, ratio_or_zero
from daycast.operators.joins import broadcast_if_small
from daycast.operators.ordering import with_running_sums_and_lags
from daycast.storage import checkpoint

DEFAULT_THRESHOLD = 0.5
RANKING_METRICS = ("average_precision", "roc_auc")

# Subscribers are a rare class, so useful decision thresholds fall in this range.
DECISION_RANGE = (0.0, 0.0008)

_BINS_PER_OCTAVE = 64
_MIN_EXPONENT = -1075
_SUB_BINS_PER_BIN = 1024


def has_valid_label_and_score() -> Column:
    """Return a predicate matching rows with a 0/1 label and a finite score."""
    return F.col(LABEL).isin(0, 1) & is_finite(SCORE)


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("ones"),
        F.count_if(F.col(LABEL) == 0).alias("zeros"),
    ]


def threshold_counts(scored_df: DataFrame, keys: Sequence[str] = (SPLIT,)) -> DataFrame:
    """Return one row per group and distinct score, with ``tp`` and ``fp`` when that score is the threshold.

    ``is_top`` marks the highest score. ``is_corner`` marks both endpoints and every score whose class counts
    differ from those of the next lower score; the other points are collinear with their neighbors.
    """
    score_counts_df = (
        scored_df.filter(has_valid_label_and_score())
        .groupBy(*keys, SCORE)
        .agg(*_class_counts())
    )
    cumulative_df = with_running_sums_and_lags(
        score_counts_df,
        [SCORE],
        keys,
        sums=["ones", "zeros"],
        previous=["ones", "zeros"],
    )

    def count_above(name: str) -> Column:
        return F.col(f"total_{name}") - F.col(f"running_{name}")

    def equals_previous(name: str) -> Column:
        return F.col(name).eqNullSafe(F.col(f"previous_{name}"))

    is_top = count_above("ones") + count_above("zeros") == 0
    return cumulative_df.select(
        *keys,
        F.col(SCORE).alias("threshold"),
        (count_above("ones") + F.col("ones")).alias("tp"),
        (count_above("zeros") + F.col("zeros")).alias("fp"),
        F.col("total_ones").alias("positives"),
        F.col("total_zeros").alias("negatives"),
        is_top.alias("is_top"),
        (is_top | ~(equals_previous("ones") & equals_previous("zeros"))).alias(
            "is_corner"
        ),
    )


def ranking_metrics(scored_df: DataFrame, keys: Sequence[str] = (SPLIT,)) -> DataFrame:
    """Compute ``average_precision`` and ``roc_auc`` per group. A metric is 0 if a class it requires is absent.

    Average precision is the mean, over positive rows, of the precision with that row's score as the threshold.
    """
    score_counts_df = (
        scored_df.filter(has_valid_label_and_score())
        .groupBy(*keys, SCORE)
        .agg(*_class_counts())
    )
    cumulative_df = with_running_sums_and_lags(
        score_counts_df, [F.desc(SCORE)], keys, sums=["ones", "zeros"]
    )
    precision = F.col("running_ones") / (F.col("running_ones") + F.col("running_zeros"))
    frac_negatives_below = 1 - F.try_divide(
        F.col("running_zeros") - F.col("zeros") / 2, "total_zeros"
    )

    def mean_over_positives(value: Column) -> Column:
        # Decimal sums are exact, so identical rankings get identical metrics regardless of summation order.
        return ratio_or_zero(
            F.sum((F.col("ones") * value).cast("decimal(28,15)")).cast("double"),
            F.sum("ones"),
        )

    means = map(mean_over_positives, (precision, frac_negatives_below))
    return cumulative_df.groupBy(*keys).agg(
        *(mean.alias(name) for name, mean in zip(RANKING_METRICS, means))
    )


def _with_zero_recall_point(counts_df: DataFrame, threshold: Column) -> DataFrame:
    """Add a point with no predicted positives to each group."""
    zero_recall_flags = F.when(F.col("is_top"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_zero_recall_point = F.col("is_empty")
    return counts_df.withColumn("is_empty", F.explode(zero_recall_flags)).withColumns(
        {
            "threshold": F.when(is_zero_recall_point, threshold).otherwise(
                F.col("threshold")
            ),
            "tp": F.when(is_zero_recall_point, 0).otherwise(F.col("tp")),
            "fp": F.when(is_zero_recall_point, 0).otherwise(F.col("fp")),
        }
    )


def _roc_points(counts_df: DataFrame) -> DataFrame:
    points_df = _with_zero_recall_point(
        counts_df.filter("is_corner"), F.col("threshold") + 1
    )
    rates = {
        "fpr": F.try_divide("fp", "negatives"),
        "tpr": F.try_divide("tp", "positives"),
    }
    return points_df.withColumns(rates)


def roc_curve(counts_df: DataFrame, keys: Sequence[str] = (SPLIT,)) -> DataFrame:
    """Return false and true positive rates at the ROC corner points, starting from a threshold above every score."""
    return _roc_points(counts_df).select(*keys, "fp", "tp", "threshold", "fpr", "tpr")


def error_tradeoff(
    counts_df: DataFrame,
    keys: Sequence[str] = (SPLIT,),
    between: tuple[float, float] | None = None,
) -> DataFrame:
    """Return false positives and false negatives at each ROC point, optionally within a threshold range."""
    points_df = _roc_points(counts_df).withColumn(
        "fn", F.col("positives") - F.col("tp")
    )
    if between:
        points_df = points_df.filter(F.col("threshold").between(*between))
    return points_df.select(
        *keys,
        "fp",
        "fn",
        "threshold",
        "fpr",
        F.try_divide("fn", "positives").alias("fnr"),
    )


def precision_recall_curve(
    counts_df: DataFrame, keys: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Return precision and recall at every score, plus an endpoint with precision 1 and recall 0."""
    predicted_positives = F.col("tp") + F.col("fp")
    positives = F.col("positives")
    recall = F.when(predicted_positives == 0, 0.0).otherwise(
        F.coalesce(F.try_divide("tp", positives), F.lit(1.0))
    )
    return _with_zero_recall_point(counts_df, F.lit(None)).select(
        *keys,
        predicted_positives.alias("flagged"),
        "tp",
        "threshold",
        F.coalesce(F.try_divide("tp", predicted_positives), F.lit(1.0)).alias(
            "precision_score"
        ),
        recall.alias("recall_score"),
        (positives / (positives + F.col("negatives"))).alias("no_skill"),
    )


def best_gmean_threshold(
    counts_df: DataFrame, keys: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Return the ROC point that maximizes G-mean for each group with both classes. Ties use the highest threshold."""
    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    # Use decimals because the product of two counts can overflow a bigint and exceed the precision of a double.
    tp_tn_product = tp.cast("decimal(18,0)") * (negatives - fp).cast("decimal(18,0)")
    point = F.struct(
        tp_tn_product,
        "threshold",
        gmean(tp, fp, positives, negatives).alias("gmean"),
        "tpr",
        "fpr",
    )
    points_df = _roc_points(counts_df).filter((positives > 0) & (negatives > 0))
    best_df = points_df.groupBy(*keys).agg(F.max(point).alias("best"))
    return best_df.select(*keys, "best.threshold", "best.gmean", "best.tpr", "best.fpr")


def choose_threshold(counts_df: DataFrame) -> tuple[float, float | None]:
    """Return the best threshold and its G-mean for a single group, or the default and None if a class is absent."""
    best = best_gmean_threshold(counts_df, keys=()).first()
    return (
        (DEFAULT_THRESHOLD, None)
        if best.threshold is None
        else (best.threshold, best.gmean)
    )


def approx_best_threshold(
    scored_df: DataFrame, keys: Sequence[str] = (SPLIT,), tolerance: float = 0.005
) -> DataFrame:
    """Find a threshold whose G-mean is provably within ``tolerance`` of the optimum, without sorting the scores.

    Scores are counted in logarithmic bins, which keep high resolution where scores cluster near 0. A bin's G-mean
    is bounded above by classifying all of its positives and negatives correctly. Bins whose upper bound exceeds
    the best G-mean at any lower bin edge by more than the tolerance are subdivided and recounted. One pass is
    usually enough, and the number of bins does not depend on the row count.
    """
    score = F.col(SCORE)
    log_bin = F.floor((F.log2(F.abs(score)) - _MIN_EXPONENT) * _BINS_PER_OCTAVE)
    rows_df = scored_df.filter(has_valid_label_and_score()).select(*keys, LABEL, SCORE)
    rows_df = rows_df.withColumns(
        {"parent": F.lit(0.0), "part": F.zeroifnull(F.signum(score) * log_bin)}
    )
    bin_keys = [*keys, "parent", "part"]

    def aggregate_bins(binned_df: DataFrame) -> DataFrame:
        return binned_df.groupBy(*bin_keys).agg(
            *_class_counts(), F.min(score).alias("low"), F.max(score).alias("high")
        )

    bins_df = aggregate_bins(rows_df)
    while True:
        evaluated_df = checkpoint(_evaluate_bins(bins_df, keys, tolerance))
        candidates_df = evaluated_df.filter("is_promising").select(
            *bin_keys, "low", "high"
        )
        if candidates_df.isEmpty():
            break
        position = (score - F.col("low")) / (F.col("high") - F.col("low"))
        rows_df = rows_df.join(broadcast_if_small(candidates_df), bin_keys)
        rows_df = rows_df.withColumns(
            {"parent": F.col("low"), "part": F.floor(position * _SUB_BINS_PER_BIN)}
        )
        rows_df = rows_df.drop("low", "high")
        bins_df = (
            evaluated_df.filter(~F.col("is_promising"))
            .select(bins_df.columns)
            .unionByName(aggregate_bins(rows_df))
        )

    point = F.struct("gmean", F.col("low").alias("threshold"), "tp", "fp")
    best_df = evaluated_df.groupBy(*keys, "positives", "negatives").agg(
        F.max(point).alias("best")
    )
    return best_df.select(
        *keys,
        "positives",
        "negatives",
        "best.threshold",
        "best.tp",
        "best.fp",
        "best.gmean",
    )


def _evaluate_bins(
    bins_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    descending_window = group_window.orderBy(F.desc("low"))
    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    counts_df = bins_df.withColumns(
        {
            "tp": F.sum("ones").over(descending_window),
            "fp": F.sum("zeros").over(descending_window),
            "positives": F.sum("ones").over(group_window),
            "negatives": F.sum("zeros").over(group_window),
        }
    )
    evaluated_df = counts_df.withColumn(
        "gmean", gmean(tp, fp, positives, negatives)
    ).dropna(subset=["gmean"])
    max_improvement = gmean(tp, fp - F.col("zeros"), positives, negatives) - F.max(
        "gmean"
    ).over(group_window)
    return evaluated_df.withColumn(
        "is_promising", (F.col("low") < F.col("high")) & (max_improvement > tolerance)
    )

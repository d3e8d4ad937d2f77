"""Jobs that fit, tune, evaluate and apply the subscriber classifier.

``learner`` is either a ``Boosting`` instance or any MLlib classifier. ``preparation`` controls whether
outliers are dropped from the training data and whether feature scaling is fitted on it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.columns import LABEL, SCORE, SPLIT, USER
from daycast.models import selection, shapley
from daycast.models.boosting import Boosting, Learner
from daycast.models.classifier import (
    POSITIVE_WEIGHT,
    Preparation,
    SubscriberModel,
    fit_classifier,
)
from daycast.models.logistic import fit_balanced_logistic_terms
from daycast.models.weight_search import POSITIVE_WEIGHTS, search_weights
from daycast.operators import curves, decisions
from daycast.operators.encoding import apply_scaling, fit_scaling
from daycast.operators.profiling import FEATURE, POPULATION, VALUE, class_balance, melt
from daycast.operators.rows import constant_table
from daycast.operators.splits import FOLDS, REPEATS
from daycast.operators.user_features import FEATURES, MEASURED_FEATURES
from daycast.plans import job
from daycast.plans.deliveries import usage_csv_to_features
from daycast.plans.scores import THRESHOLD_MULTIPLIERS
from daycast.plans.training_data import outlier_rules, split_users
from daycast.plans.usage import load_user_features
from daycast.session import run_concurrently
from daycast.sources.outputs import Outputs
from daycast.storage import checkpoint

MODEL_NAME = "subscriber_model"

_SELECTION_SCHEMA = (
    f"model string, {USER} string, {SPLIT} string, {LABEL} int, in_fit boolean, {SCORE} double, "
    "val_metric double, is_best boolean"
)


def _in_split(*names: str) -> Column:
    return F.col(SPLIT).isin(*names)


def _score_users(model: SubscriberModel, users: DataFrame) -> DataFrame:
    return model.score(users).select(USER, SPLIT, LABEL, SCORE)


def _with_population(scored: DataFrame, held_out: str) -> DataFrame:
    return scored.withColumn(
        POPULATION, F.when(_in_split(held_out), "held_out").otherwise("fit")
    )


def _explain_test_users(
    model: SubscriberModel, users: DataFrame, outputs: Outputs
) -> DataFrame:
    test_users = users.filter(_in_split("test"))
    background = outputs.write(
        "background_users", shapley.sample_background(test_users, USER)
    )
    shapley_df = shapley.shapley_values(model.classifier, test_users, background, USER)
    return shapley_df.withColumn("prediction", F.col("prediction").cast("int"))


def _explain(
    users: DataFrame,
    outputs: Outputs,
    learner: Learner,
    preparation: Preparation,
    model_dir: str | None,
) -> DataFrame:
    if model_dir:
        model = SubscriberModel.load(outputs.spark, model_dir)
    else:
        model = fit_classifier(
            users.filter(_in_split("train", "val")), learner, preparation=preparation
        )
        model.save(outputs.spark, outputs.path(MODEL_NAME))
    return _explain_test_users(model, users, outputs)


@job
def boosted_classifier_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    positive_weight: int = POSITIVE_WEIGHT,
    preparation: Preparation = Preparation(),
) -> DataFrame:
    """Fit on the training and validation splits, and predict each user's probability of subscribing later.

    Saves ``subscriber_model``.
    """
    users = split_users(spark, input_dir)
    model = fit_classifier(
        users.filter(_in_split("train", "val")),
        learner,
        positive_weight,
        preparation=preparation,
    )
    model.save(spark, Outputs(spark, output_dir).path(MODEL_NAME))
    return _score_users(model, users)


@job
def class_weight_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    weights: Sequence[int] = POSITIVE_WEIGHTS,
    folds: int = FOLDS,
    repeats: int = REPEATS,
    metric: str = "f1",
    preparation: Preparation = Preparation(),
) -> DataFrame:
    """Cross-validate each positive class weight on the training and validation splits, and return all trials.

    Saves ``subscriber_model``, refitted on both splits using the weight with the best mean ``metric``
    (f1, precision or recall).
    """
    train_val = split_users(spark, input_dir).filter(_in_split("train", "val"))
    search = search_weights(
        train_val,
        learner,
        weights,
        folds,
        repeats,
        FEATURES,
        metric,
        preparation,
        [F.lit(True)],
    )
    search.models[0].save(spark, Outputs(spark, output_dir).path(MODEL_NAME))
    return search.trials


@job
def classifier_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Mapping[str, selection.Candidate] | None = None,
    learner: Learner = Boosting(),
    metric: str = "average_precision",
) -> DataFrame:
    """Compare candidate classifiers on the validation split, and return each model's score for every user.

    All models and their scaling are fitted only on the training split, excluding outliers. ``candidates`` defaults
    to logistic regression, a random forest and ``learner``. Ties go to the first candidate. Returns an empty
    DataFrame if the training data is missing a class. Saves the best model and its scaling as ``subscriber_model``,
    and writes its test ``metric`` to ``test_report``.
    """
    if metric not in selection.METRICS:
        raise ValueError(f"The metric must be one of {', '.join(selection.METRICS)}.")
    preparation = Preparation(drop_outliers=True, scale=True)
    users = checkpoint(
        split_users(spark, input_dir).withColumn(
            "in_fit", _in_split("train") & preparation.trains()
        )
    )
    train_users = users.filter("in_fit")
    positives, negatives, _ = class_balance(train_users, LABEL).first()
    if not (positives and negatives):
        return constant_table(spark, [], _SELECTION_SCHEMA)

    candidates = candidates or selection.standard_candidates(
        positives, negatives, learner
    )
    fit = partial(fit_classifier, train_users, preparation=preparation)
    fit_actions = [
        partial(fit, candidate.learner, candidate.positive_weight)
        for candidate in candidates.values()
    ]
    models = dict(zip(candidates, run_concurrently(spark, fit_actions)))
    columns = USER, SPLIT, LABEL, "in_fit", SCORE
    score_dfs = (
        model.score(users).select(F.lit(name).alias("model"), *columns)
        for name, model in models.items()
    )
    scored = checkpoint(reduce(DataFrame.union, score_dfs))

    metrics_df = checkpoint(
        selection.measure(
            scored.filter(_in_split("val", "test")), ["model", SPLIT], metric
        )
    )
    val_metrics = dict.fromkeys(models, 0.0) | dict(
        metrics_df.filter(_in_split("val")).drop(SPLIT).collect()
    )
    best_name = max(val_metrics, key=val_metrics.get)
    outputs = Outputs(spark, output_dir)
    models[best_name].save(spark, outputs.path(MODEL_NAME))
    outputs.write(
        "test_report",
        metrics_df.filter(_in_split("test") & (F.col("model") == best_name)),
    )
    val_results = [
        (name, value, name == best_name) for name, value in val_metrics.items()
    ]
    return scored.join(
        constant_table(
            spark, val_results, "model string, val_metric double, is_best boolean"
        ),
        "model",
    )


@job
def fit_threshold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    positive_weight: int = POSITIVE_WEIGHT,
    preparation: Preparation = Preparation(),
) -> DataFrame:
    """Fit on the training split, select the threshold that maximizes validation G-mean, and apply it to all users.

    Writes ``roc_curve`` and ``error_tradeoff`` for the validation split.
    """
    users = split_users(spark, input_dir)
    model = fit_classifier(
        users.filter(_in_split("train")),
        learner,
        positive_weight,
        preparation=preparation,
    )
    scored = checkpoint(_score_users(model, users))
    counts = curves.threshold_counts(scored.filter(_in_split("val")))
    Outputs(spark, output_dir).write_all(
        roc_curve=curves.roc_curve(counts), error_tradeoff=curves.error_tradeoff(counts)
    )
    threshold, gmean = curves.choose_threshold(counts)
    predictions = decisions.apply_threshold(scored, threshold).withColumn(
        "val_gmean", F.lit(gmean).cast("double")
    )
    return predictions.select(*scored.columns, "threshold", "val_gmean", "predicted")


@job
def evaluate_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    positive_weight: int = POSITIVE_WEIGHT,
    preparation: Preparation = Preparation(),
    threshold: float = curves.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit on the training and validation splits, and compare in-sample metrics with test metrics.

    Writes ``roc_curve`` and ``precision_recall_curve`` for the test split.
    """
    users = split_users(spark, input_dir)
    model = fit_classifier(
        users.filter(_in_split("train", "val")),
        learner,
        positive_weight,
        preparation=preparation,
    )
    scored = _with_population(checkpoint(_score_users(model, users)), held_out="test")
    counts = curves.threshold_counts(scored.filter(_in_split("test")))
    Outputs(spark, output_dir).write_all(
        roc_curve=curves.roc_curve(counts),
        precision_recall_curve=curves.precision_recall_curve(counts),
    )
    return decisions.classification_report(
        decisions.count_outcomes(scored, [POPULATION], threshold)
    )


@job(stores_result=True)
def score_new_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    preparation: Preparation = Preparation(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score the users in a batch of usage CSV data with a saved model, and write ``new_user_scores``.

    Without ``model_dir``, a model is first fitted on all known users and saved as ``subscriber_model``.
    The input label is passed through for evaluation only.
    """
    outputs = Outputs(spark, output_dir)
    if model_dir is None:
        model_dir = outputs.path(MODEL_NAME)
        fit_classifier(
            load_user_features(spark, input_dir), learner, preparation=preparation
        ).save(spark, model_dir)
    predictions = SubscriberModel.load(spark, model_dir).decide(
        usage_csv_to_features(spark, input_dir, outputs.folder)
    )
    return outputs.write(
        "new_user_scores", predictions.select(USER, SCORE, "predicted", LABEL)
    )


@job
def logistic_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on standardized features, excluding outliers, and return its terms."""
    users = checkpoint(outlier_rules(spark, input_dir))
    return fit_balanced_logistic_terms(
        apply_scaling(users, fit_scaling(users, MEASURED_FEATURES)), FEATURES
    )


@job
def shapley_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    preparation: Preparation = Preparation(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute per-feature Shapley values for each test user's binary prediction.

    Uses the model in ``model_dir``, or fits and saves ``subscriber_model`` as
    ``boosted_classifier_scores`` does. Writes ``background_users``.
    """
    return _explain(
        split_users(spark, input_dir),
        Outputs(spark, output_dir),
        learner,
        preparation,
        model_dir,
    )


@job
def feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    preparation: Preparation = Preparation(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by their mean absolute contribution in ``shapley_values``."""
    values = shapley_values(
        spark,
        input_dir,
        output_dir,
        learner=learner,
        preparation=preparation,
        model_dir=model_dir,
    )
    return shapley.feature_importance(values)


@job
def top_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = 7,
    learner: Learner = Boosting(),
    preparation: Preparation = Preparation(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return the ``top`` most important features in long format, with one row per user and feature."""
    users = split_users(spark, input_dir)
    ranking = shapley.feature_importance(
        _explain(users, Outputs(spark, output_dir), learner, preparation, model_dir)
    )
    selected_features = [
        row[FEATURE] for row in ranking.orderBy("importance_rank").take(top)
    ]
    rank = F.array_position(F.lit(selected_features), F.col(FEATURE)).cast("int")
    return melt(users, selected_features, [USER, LABEL]).select(
        USER,
        rank.alias("importance_rank"),
        FEATURE,
        F.col(VALUE).alias("feature_value"),
        LABEL,
    )


@job(stores_result=True)
def subscriber_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Boosting(),
    weights: Sequence[int] = POSITIVE_WEIGHTS,
    folds: int = FOLDS,
    repeats: int = REPEATS,
    metric: str = "f1",
    preparation: Preparation = Preparation(),
    multipliers: Sequence[int] = THRESHOLD_MULTIPLIERS,
) -> DataFrame:
    """Train, evaluate and explain the model end to end from the raw log. Test labels are never used for tuning.

    After the class weight search, the validation stage fits on the training split and selects the threshold on the
    validation split. The test stage refits on both and reports test metrics at each multiple of that threshold.

    Saves ``subscriber_model`` with its threshold. Writes ``user_features``, ``weight_search``, ``report``,
    ``confusion_matrix``, ``feature_importance`` and ``background_users``, plus ``roc_curve``,
    ``error_tradeoff`` and ``precision_recall_curve`` for each stage's held-out split.
    """
    outputs = Outputs(spark, output_dir)
    users = outputs.write("user_features", split_users(spark, input_dir))
    train_val = users.filter(_in_split("train", "val"))
    stage_filters = [_in_split("train"), F.lit(True)]
    search = search_weights(
        train_val,
        learner,
        weights,
        folds,
        repeats,
        FEATURES,
        metric,
        preparation,
        stage_filters,
    )
    weight, trials, (val_model, final_model) = search

    val_scores = _with_population(_score_users(val_model, train_val), "val").withColumn(
        "stage", F.lit("validation")
    )
    test_scores = _with_population(_score_users(final_model, users), "test").withColumn(
        "stage", F.lit("test")
    )
    scored = checkpoint(val_scores.unionByName(test_scores))
    counts = curves.threshold_counts(
        scored.filter(F.col(POPULATION) == "held_out"), ["stage"]
    )
    threshold, _ = curves.choose_threshold(
        counts.filter(F.col("stage") == "validation")
    )
    replace(final_model, threshold=threshold).save(spark, outputs.path(MODEL_NAME))

    eval_df = decisions.with_thresholds(scored, threshold, sorted({1, *multipliers}))
    eval_df = eval_df.filter((F.col("stage") == "test") | (F.col("multiplier") == 1))
    keys = ["stage", "multiplier", POPULATION, "positive_weight", "threshold"]
    outcomes = decisions.count_outcomes(
        eval_df.withColumn("positive_weight", F.lit(weight)), keys, F.col("threshold")
    )
    output_tables = outputs.write_all(
        report=decisions.classification_report(outcomes).drop("fn", "tn"),
        confusion_matrix=decisions.confusion_matrix(outcomes),
        weight_search=trials,
        roc_curve=curves.roc_curve(counts, ["stage"]),
        error_tradeoff=curves.error_tradeoff(counts, ["stage"]),
        precision_recall_curve=curves.precision_recall_curve(counts, ["stage"]),
        feature_importance=shapley.feature_importance(
            _explain_test_users(final_model, users, outputs)
        ),
    )
    return output_tables["report"]

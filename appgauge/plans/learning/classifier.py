"""Logistic regression helpers shared by the classifiers: train, save, score with the saved model, and evaluate."""

import warnings
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.ratios import round_half_even
from appgauge.sinks.tables import store

MAX_ITERATIONS = 200


def convergence_columns(iterations: int) -> dict[str, Column]:
    """Return the `iterations` and `converged` columns for a solver run. Warns if it did not converge."""
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The fit did not converge in {iterations} iterations.",
            RuntimeWarning,
            stacklevel=2,
        )
    return {
        "iterations": F.lit(iterations),
        "converged": F.lit(iterations < MAX_ITERATIONS),
    }


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into the `features` vector column that MLlib expects."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def train_classifier(
    examples: DataFrame, features: Sequence[Column], label: str, model_path: str
) -> int:
    """Fit a logistic regression for a boolean `label`, save the model, and return the number of iterations."""
    # One all-zero example per class acts as a weak prior, keeping the fit well-defined if a class is absent.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        feature_vector([F.lit(0)] * len(features)), F.col("id").alias("label")
    )
    training = examples.select(
        feature_vector(features), F.col(label).cast("long").alias("label")
    ).union(prior)
    # With few features, iteratively reweighted least squares needs only a few passes; gradient methods need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=MAX_ITERATIONS, tol=1e-3
    )
    model = estimator.fit(training)
    model.write().overwrite().save(model_path)
    return model.summary.numIterations


def with_probability(
    rows: DataFrame, features: Sequence[Column], model_path: str
) -> DataFrame:
    """Score each row with a saved model and add the result as a `probability` column."""
    predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
        rows.select("*", feature_vector(features))
    )
    # Round because the last digits depend on the floating-point summation order across executors during training.
    return predictions.select(
        *rows.columns, round_half_even(F.col("prediction"), 8).alias("probability")
    )


def evaluate_classifier(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the example count, positive count, Brier score and ROC AUC (if both classes are present)."""
    scores_and_labels = predictions.select(
        "probability", F.col(label).cast("double").alias("label")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scores_and_labels
    )
    return scores_and_labels.agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
    )


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[Column],
    label: str,
    keep: Sequence[str],
    job_dir: str,
) -> DataFrame:
    """Train on `train_df` and return scores for `test_df`. Writes `model`, `scores` and `quality` to `job_dir`."""
    iterations = train_classifier(train_df, features, label, f"{job_dir}/model")
    predictions = with_probability(test_df, features, f"{job_dir}/model").select(
        *keep, label, "probability"
    )
    scores = store(predictions, f"{job_dir}/scores")
    store(
        evaluate_classifier(scores, label).withColumns(convergence_columns(iterations)),
        f"{job_dir}/quality",
    )
    return scores

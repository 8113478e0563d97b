"""Linear models fitted by Spark ML and returned as column expressions, so that scoring stays in whole-stage codegen.

``features`` are SQL expressions that must never evaluate to null.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.plans.checkpoints import Checkpoint, checkpoint

# Light L2 regularisation keeps the fit well defined when features are constant or collinear.
_L2_REG_PARAM = 1e-3


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression for a boolean label. If either class is missing, predict the smoothed positive rate."""
    training = _build_training_set(examples, features, label, "1")
    positives = training.totals["label_sum"]
    if not 0 < positives < training.rows:
        return F.lit((positives + 1) / (training.rows + 2))
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4).fit(
        _with_vectors(training)
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def fit_value(
    examples: DataFrame, features: Sequence[str], label: str, weight: str
) -> Column:
    """Fit a weighted least-squares regression. If the training set is empty, predict 0."""
    training = _build_training_set(examples, features, label, weight)
    if not training.totals["label_spread"]:
        return F.lit(training.totals["label_sum"] / max(training.rows, 1))
    model = LinearRegression(
        regParam=_L2_REG_PARAM, solver="normal", weightCol="weight"
    ).fit(_with_vectors(training))
    return _linear_predictor(features, model.coefficients, model.intercept)


def _build_training_set(
    examples: DataFrame, features: Sequence[str], label: str, weight: str
) -> Checkpoint:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return checkpoint(
        examples.selectExpr(
            f"array({features_sql}) AS features",
            f"double({label}) AS label",
            f"double({weight}) AS weight",
        ),
        label_sum="coalesce(sum(label), 0D)",
        label_spread="max(label) - min(label)",
    )


def _with_vectors(training: Checkpoint) -> DataFrame:
    return training.df.withColumn("features", array_to_vector(F.col("features")))


def _linear_predictor(
    features: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (
        f"{float(coef)!r}D * double({feature})"
        for coef, feature in zip(coefficients, features, strict=True)
    )
    return F.expr(" + ".join(terms)) + intercept

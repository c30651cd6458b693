"""Generalised linear models that are fitted by Spark ML and applied as plain column expressions.

Fitting takes a few passes over the training data, each of which aggregates a feature-by-feature matrix. The optimum is
unique, so the result does not depend on how the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A light ridge penalty keeps the fit stable when features are collinear or constant.
_REG_PARAM = 1e-3
# Convergence tolerance: fitting stops once no coefficient changes by more than this.
_TOLERANCE = 1e-3
# Scores are clamped so that ``exp`` does not overflow for accounts far outside the training distribution.
_MAX_ABS_SCORE = 30


def safe_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of the binary ``label`` as a column expression.

    If the training data does not contain both classes, return the Laplace-smoothed positive rate as a constant.
    """
    positive_count, total_count = train_df.agg(F.count_if(label), F.count("*")).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    return 1 / (1 + F.exp(-_fit_linear_score(train_df, features, label, "binomial")))


def fit_expected_amount(
    train_df: DataFrame, features: Sequence[Column], amount: Column
) -> Column:
    """Fit a hurdle model for the expected ``amount``: the probability that it is positive times its size if positive.

    The size is fitted by least squares on the log scale, so outliers cannot make it diverge. This gives a geometric
    mean, which is biased low, so predictions are calibrated to the training amounts, down-weighting large accounts.
    """
    amount = F.greatest(amount, F.lit(0))
    if train_df.filter(amount > 0).isEmpty():
        return F.lit(0.0)
    conditional_amount = F.exp(
        _fit_linear_score(
            train_df.filter(amount > 0), features, F.log(amount), "gaussian"
        )
    )
    unscaled = fit_probability(train_df, features, amount > 0) * conditional_amount
    sqrt_pred = F.col("_root")
    (scale,) = (
        train_df.withColumn("_root", F.sqrt(unscaled))
        .agg(F.sum(amount / sqrt_pred) / F.sum(sqrt_pred))
        .first()
    )
    return unscaled * scale


def _fit_linear_score(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    inputs = [feature.cast("double") for feature in features]
    assembled_df = train_df.select(
        F.array(*inputs).alias("inputs"), label.cast("double").alias("label")
    ).persist()
    try:
        regression = GeneralizedLinearRegression(
            family=family, regParam=_REG_PARAM, tol=_TOLERANCE
        )
        model = regression.fit(
            assembled_df.withColumn("features", array_to_vector("inputs"))
        )
    finally:
        assembled_df.unpersist()
    score = sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        F.lit(model.intercept),
    )
    return F.least(F.greatest(score, F.lit(-_MAX_ABS_SCORE)), F.lit(_MAX_ABS_SCORE))

"""Logistic regression that is fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.storage import checkpoint_with_metrics


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a model and return the predicted probability of ``label`` as a column expression.

    Features must not be null. Unless both classes are present, fitting is skipped and the
    Laplace-smoothed positive rate is returned.
    """
    training, metrics = checkpoint_with_metrics(
        examples.select(
            F.array(*(feature.cast("double") for feature in features)).alias(
                "features"
            ),
            label.cast("double").alias("label"),
            weight.cast("double").alias("weight"),
        ),
        positive=F.sum(F.col("label") * F.col("weight")),
        total=F.sum("weight"),
    )
    positive = metrics["positive"] or 0
    total = metrics["total"] or 0
    if positive in (0, total):
        return F.lit((positive + 1) / (total + 2))

    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

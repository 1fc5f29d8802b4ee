"""Logistic regression fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from tillbook.sources.scratch import materialize_with_metrics

# Regularization strength as an equivalent sample size. It stabilizes fits on small samples and
# has less effect as the training set grows.
_PRIOR_EXAMPLES = 10


def fit_probability(
    examples: DataFrame, label: Column, features: Sequence[Column], fallback: Column
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    Identical examples are aggregated into one weighted row. With low-cardinality features, this
    keeps the table scanned on each iteration small regardless of the number of examples.
    Returns ``fallback`` if the training data does not contain both classes.
    """
    values = [feature.cast("double") for feature in features]
    feature_columns = {f"feature_{i}": value for i, value in enumerate(values)}
    training, metrics = materialize_with_metrics(
        examples.withColumns({"label": label.cast("int"), **feature_columns})
        .groupBy("label", *feature_columns)
        .count()
        .select("label", "count", array(*feature_columns).alias("features")),
        examples=F.sum("count"),
        positives=F.sum(col("count") * col("label")),
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return fallback
    reg_param = _PRIOR_EXAMPLES / metrics["examples"]
    regression = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
    model = regression.fit(training.withColumn("features", array_to_vector("features")))
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Repurchase prediction using logistic regression on customer recency and frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    least,
    lit,
    log1p,
    when,
)

from tillbook.models.logistic import fit_probability
from tillbook.operators.days import materialize_with_date_span


def repurchase_scores(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last ``horizon_days``.

    That period is held out. The model is trained on the preceding horizon, with features as of its
    start and labels from the purchases made during it.
    """
    purchase_days, _, max_date = materialize_with_date_span(
        lines.select("customer_id", "order_date").distinct(), "order_date"
    )
    cutoff = date_sub(max_date, horizon_days)
    train_df = _customer_features_as_of(
        purchase_days, date_sub(cutoff, horizon_days), horizon_days
    )

    recency = col("recency_days")
    frequency = col("days_in_last_horizon")
    # Cap recency and tenure: the training data has one horizon less history than the scoring data.
    features = [
        least(recency, lit(2 * horizon_days)),
        log1p(recency),
        log1p(frequency),
        log1p("days_in_horizon_before"),
        log1p(least("tenure_days", lit(horizon_days))),
    ]
    # Without training history, fall back to a Poisson process at the recent purchase rate.
    purchase_rate = (frequency + 1) / (horizon_days + 2 * recency)
    fallback = 1 - exp(-purchase_rate * horizon_days)
    probability = fit_probability(train_df, col("repurchased"), features, fallback)
    return _customer_features_as_of(purchase_days, cutoff, horizon_days).select(
        "customer_id",
        recency,
        "repurchased",
        probability.alias("repurchase_probability"),
    )


def _customer_features_as_of(
    purchase_days: DataFrame, as_of_date: Column, horizon_days: int
) -> DataFrame:
    """Return features and a next-horizon repurchase label for each customer seen by ``as_of_date``."""
    age = datediff(as_of_date, "order_date")
    past_age = when(age >= 0, age)
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            count_if(age.between(0, horizon_days - 1)).alias("days_in_last_horizon"),
            count_if(age.between(horizon_days, 2 * horizon_days - 1)).alias(
                "days_in_horizon_before"
            ),
            bool_or(age.between(-horizon_days, -1)).alias("repurchased"),
        )
        .filter(col("recency_days").isNotNull())
    )

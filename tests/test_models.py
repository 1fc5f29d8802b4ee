"""Test that each model matches or beats a baseline on held-out dates, without data leakage."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import isfinite
from random import Random

import numpy
import pandas
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparing import get_reference_rows, rows_of
from tests.made_up import make_single_sale_shop
from tillbook.analytics.queries import order_totals
from tillbook.models import (
    cancellation,
    demand,
    queries,
    recommendations,
    repurchase,
    segments,
)
from tillbook.plans.queries import trusted_sales_lines
from tillbook.session import literal_rows


def mean_squared_error(predicted, actual) -> float:
    return float(
        numpy.mean((numpy.asarray(predicted) - numpy.asarray(actual, float)) ** 2)
    )


def area_under_curve(scores: pandas.Series, labels: pandas.Series) -> float:
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / positive_count / (~labels).sum()


def split_train_test(
    lines: list[dict], held_out_days: int
) -> tuple[list[dict], list[dict]]:
    cutoff = max(line["order_date"] for line in lines) - timedelta(held_out_days)
    train_lines = [line for line in lines if line["order_date"] <= cutoff]
    return train_lines, [line for line in lines if line["order_date"] > cutoff]


def products_by_customer(lines: list[dict]) -> dict[str, set[str]]:
    purchases = defaultdict(set)
    for line in lines:
        purchases[line["customer_id"]].add(line["product_id"])
    return dict(purchases)


def inertia(points: numpy.ndarray, labels: numpy.ndarray) -> float:
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def lloyd_inertia(points: numpy.ndarray, seed: int) -> float:
    centroids = numpy.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = numpy.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return inertia(points, labels)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_customer_profiles_get_separate_segments(spark, kinds):
    rows = [(0, 1, 100_000)] * 500 + [
        (0, 1, 100_000 + offset) for offset in range(kinds)
    ]
    rfm_df = literal_rows(
        spark, rows, "recency_days int, order_count int, net_sales_amount int"
    )
    assignments = rows_of(
        segments.segment_customers(rfm_df).distinct().select("segment")
    )
    assert len(assignments) == len(set(assignments)) == kinds


def test_cancellation_scores_are_no_worse_than_channel_rate_baseline(spark, medium_dir):
    orders = pandas.DataFrame(get_reference_rows("order_totals", medium_dir))
    order_dates = orders.order_timestamp.dt.normalize()
    is_scored = (order_dates > order_dates.max() - timedelta(60)) | (
        orders.order_status == "PENDING"
    )
    train = orders[~is_scored]
    channel_rates = (
        (train.order_status == "CANCELLED").groupby(train.sales_channel).mean()
    )

    scores = queries.order_cancellation_model(spark, medium_dir).toArrow().to_pandas()
    assert sorted(scores.order_id) == sorted(orders[is_scored].order_id)
    labelled = scores[scores.order_status != "PENDING"]
    is_cancelled = labelled.order_status == "CANCELLED"
    baseline_error = mean_squared_error(
        labelled.sales_channel.map(channel_rates), is_cancelled
    )
    assert (
        mean_squared_error(labelled.cancel_probability, is_cancelled) <= baseline_error
    )


# Daily revenue as a function of the day offset from the cutoff.
SERIES = {
    "step up five weeks ago": lambda day: 650 if day > -35 else 500,
    "step down last week": lambda day: 300 if day > -7 else 500,
    "2% growth a week": lambda day: 500 * 1.02 ** (day / 7),
    "1% growth a week": lambda day: 500 * 1.01 ** (day / 7),
    "ten days old": lambda day: 500 * (day > -10),
    "weekends only": lambda day: 500 * (day % 7 < 2),
}


@pytest.mark.parametrize("noise", [0, 0.05])
@pytest.mark.parametrize("name", SERIES)
def test_forecast_handles_level_shifts_trends_and_new_or_sparse_series(
    spark, name, noise
):
    rng, cutoff = Random(0), date(2026, 6, 1)
    revenue = {
        day: round(SERIES[name](day) * rng.gauss(1, noise)) for day in range(-330, 29)
    }
    rows = [
        (name, cutoff + timedelta(day), Decimal(revenue[day]))
        for day in revenue
        if revenue[day]
    ]
    lines_df = literal_rows(
        spark, rows, "category string, order_date date, net_sales_amount decimal"
    )
    forecasts = [row[3] for row in rows_of(demand.forecast_revenue(lines_df))]

    actuals = [revenue[day] for day in range(1, 29)]
    error = sum(abs(a - b) for a, b in zip(actuals, forecasts, strict=True))
    seasonal_naive_error = sum(
        abs(actual - revenue[n % 7 - 6]) for n, actual in enumerate(actuals)
    )
    assert error <= seasonal_naive_error + (
        0 if "growth" in name else 0.02 * sum(actuals)
    )


def test_weekly_seasonality_uses_oldest_training_data(spark, medium_dir):
    lines_df = trusted_sales_lines(spark, medium_dir)
    trimmed_df = lines_df.where(
        col("order_date") > lines_df.agg(F.min("order_date")).first()[0]
    )
    forecasts = (
        [row[3] for row in rows_of(demand.forecast_revenue(df))]
        for df in (lines_df, trimmed_df)
    )
    assert next(forecasts) != pytest.approx(next(forecasts))


@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (queries.order_cancellation_model, 1),
        (queries.customer_repurchase_model, 1),
        (queries.daily_sales_forecast, float("inf")),
    ],
)
def test_predictions_stay_in_range_with_minimal_history(
    spark, tmp_path, model, highest
):
    shop = make_single_sale_shop() + make_single_sale_shop()
    shop.orders[1] |= {"order_id": "O2", "order_timestamp": "2026-05-01"}
    shop.order_items[1] |= {"order_id": "O2"}
    predictions = [row[-1] for row in model(spark, shop.save(tmp_path)).collect()]
    assert predictions and all(
        isfinite(value) and 0 <= value <= highest for value in predictions
    )


def assert_same_scores(
    left_df: DataFrame, right_df: DataFrame, *key_columns: str
) -> None:
    left_rows, right_rows = (
        rows_of(df.select(*key_columns, df.columns[-1])) for df in (left_df, right_df)
    )
    assert [row[:-1] for row in left_rows] == [row[:-1] for row in right_rows]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], rel=1e-6
    )


@pytest.mark.parametrize(
    ("model", "held_out_days", "key"),
    [
        (recommendations.recommend_products, 60, ["customer_id", "list_rank"]),
        (repurchase.repurchase_scores, 90, ["customer_id"]),
        (demand.forecast_revenue, 28, ["category", "order_date"]),
    ],
)
def test_held_out_sales_do_not_leak_into_scores(
    spark, awkward_dir, model, held_out_days, key
):
    lines_df = trusted_sales_lines(spark, awkward_dir)
    order_date = col("order_date")
    max_date = lines_df.agg(F.max(order_date)).first()[0]
    filtered_df = lines_df.where(
        (order_date <= max_date - timedelta(held_out_days)) | (order_date == max_date)
    )
    assert_same_scores(model(lines_df), model(filtered_df), *key)


def test_recent_statuses_do_not_leak_into_cancellation_scores(spark, awkward_dir):
    totals_df = order_totals(spark, awkward_dir)
    is_recent = col("order_timestamp") > "2026-07-15"
    status = when(is_recent, "CANCELLED").otherwise(col("order_status"))
    relabelled_df = totals_df.withColumn("order_status", status)
    assert_same_scores(
        *map(cancellation.cancellation_scores, [totals_df, relabelled_df]), "order_id"
    )

"""Demand forecasting and discount sensitivity per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillbook.functions import money
from tillbook.operators.days import fill_missing_days, materialize_with_date_span
from tillbook.operators.ordered import top_n_per_group

# Candidate [level, trend] smoothing gains, applied to each week's forecast error.
_GAINS = [
    [1.0, 0.0],
    [0.5, 0.0],
    [0.25, 0.0],
    [0.1, 0.0],
    [1.0, 0.3],
    [0.5, 0.1],
    [0.25, 0.03],
]
_DAMPING = 0.95
# Weight of each week's backtest error relative to the following week's.
_ERROR_DECAY = 0.9
_MIN_TESTED_WEEKS = 4
# A final-week error above this multiple of the average error indicates a structural break.
_BREAK = 3


def forecast_revenue(lines: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each category's daily revenue for the last ``horizon_days``, alongside the actuals.

    Holt's damped trend method is fitted to each category's weekly revenue since its first sale.
    Day-of-week seasonality is estimated from all days before the cutoff and pooled across
    categories to stabilize small ones. Each category uses the smoothing gains with the lowest
    one-week-ahead error. It falls back to a seasonal naive forecast (repeating the last week) if
    that performed at least as well, the history is too short, or the last week shows a structural
    break.
    """
    revenue = lines.groupBy("category", "order_date").agg(
        money.total("net_sales_amount").alias("actual_amount")
    )
    daily, min_date, max_date = materialize_with_date_span(revenue, "order_date")
    # Weeks are indexed relative to the cutoff: week 0 is the first forecast week.
    day_offset = datediff("order_date", max_date) + horizon_days - 1
    days = fill_missing_days(
        daily, ["category"], "order_date", date_sub(min_date, 6), max_date
    )
    days = days.withColumns({"week": floor(day_offset / 7), "day": pmod(day_offset, 7)})
    training = days.filter("week < 0")
    amount = col("actual_amount").cast("double")

    # The unpartitioned window holds only seven rows, one per day of the week.
    share = try_divide(F.sum(amount), F.sum(F.sum(amount)).over(Window.partitionBy()))
    seasonality = training.groupBy("day").agg(coalesce(share, lit(0.0)).alias("share"))
    sorted_days = sort_array(
        collect_list(struct("day", amount.alias("amount"), "share"))
    )
    weeks = (
        training.join(seasonality, "day")
        .groupBy("category", "week")
        .agg(sorted_days.alias("days"))
    )
    first_weeks = daily.groupBy("category").agg(
        F.min(floor(day_offset / 7)).alias("first_week")
    )
    # The collected array is bounded by the number of weeks in the date range.
    histories = (
        weeks.join(first_weeks, "category")
        .filter("week >= first_week")
        .groupBy("category")
        .agg(sort_array(collect_list(struct("week", "days")))["days"].alias("weeks"))
    )

    candidates = posexplode(lit(_GAINS)).alias("place", "gains")
    fits = histories.select("*", candidates).withColumn(
        "fit", _holt_smooth(col("weeks"))
    )
    best = top_n_per_group(
        fits, ["category"], [col("fit.error"), col("place")], 1, "choice"
    )
    holdout = days.filter("week >= 0").join(
        best.select("category", "fit.*"), "category"
    )

    same_weekday = col("last_week")[col("day")]
    trend_factor = _DAMPING * (1 - F.pow(_DAMPING, col("week") + 1)) / (1 - _DAMPING)
    holt_forecast = (col("level") + col("trend") * trend_factor) * same_weekday["share"]
    beats_naive = (col("weeks") >= _MIN_TESTED_WEEKS) & (
        col("error") < col("naive_error")
    )
    use_holt = beats_naive & ~col("broken")
    forecast = when(use_holt, greatest(holt_forecast, lit(0.0))).otherwise(
        same_weekday["amount"]
    )
    output_columns = "category", "order_date", "actual_amount"
    return holdout.select(*output_columns, forecast.alias("forecast_amount"))


def _holt_smooth(weeks: Column) -> Column:
    """Apply Holt smoothing with the row's ``gains``, tracking model and seasonal naive errors."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def build_state(**fields: Column | float | bool) -> Column:
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def update_state(state: Column, days: Column) -> Column:
        predicted = state["level"] + _DAMPING * state["trend"]
        residual = array_sum(days["amount"]) - predicted
        abs_error = array_sum(
            transform(days, lambda day: F.abs(day["amount"] - predicted * day["share"]))
        )
        naive_errors = zip_with(
            days, state["last_week"], lambda a, b: F.abs(a.amount - b.amount)
        )
        return build_state(
            level=predicted + col("gains")[0] * residual,
            trend=_DAMPING * state["trend"] + col("gains")[1] * residual,
            error=_ERROR_DECAY * state["error"] + abs_error,
            naive_error=_ERROR_DECAY * state["naive_error"] + array_sum(naive_errors),
            weeks=_ERROR_DECAY * state["weeks"] + 1,
            broken=abs_error * state["weeks"] > _BREAK * state["error"],
            last_week=days,
        )

    defaults = {
        "trend": 0.0,
        "error": 0.0,
        "naive_error": 0.0,
        "weeks": 0.0,
        "broken": False,
    }
    initial_state = build_state(
        level=array_sum(weeks[0]["amount"]), **defaults, last_week=weeks[0]
    )
    return aggregate(F.slice(weeks, 2, size(weeks)), initial_state, update_state)


def discount_response(lines: DataFrame) -> DataFrame:
    """Fit a per-category linear regression of line quantity on discount in percentage points.

    Slope, intercept and R-squared are null if the discount is constant. R-squared is also null if
    the quantity is constant.
    """
    quantity = col("quantity")
    discount = col("discount_pct")
    discount_varies = F.min(discount) < F.max(discount)
    quantity_is_constant = F.min(quantity) == F.max(quantity)
    slope = when(quantity_is_constant, 0.0).otherwise(regr_slope(quantity, discount))
    return lines.groupBy("category").agg(
        count("*").alias("line_count"),
        when(discount_varies, slope).alias("slope"),
        when(discount_varies, regr_intercept(quantity, discount)).alias("intercept"),
        when(
            discount_varies & ~quantity_is_constant, regr_r2(quantity, discount)
        ).alias("r_squared"),
    )

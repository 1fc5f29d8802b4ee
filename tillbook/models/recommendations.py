"""Product recommendations based on product popularity and customer category preferences.

A customer's next new product is modelled in two steps: they pick a category, and then a product in
proportion to its buyer count. Category preferences have a Dirichlet prior centred on the overall
purchase distribution, with a concentration estimated from the variation between customers.

Within a category, the product ranking is the same for all customers. Each customer's exact top N
can therefore be found near the top of a few ranked lists, without scoring the whole catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.operators.days import materialize_with_date_span
from tillbook.operators.keys import join_on, group_by_high_cardinality
from tillbook.operators.ordered import top_n_per_group, running_totals
from tillbook.sources.scratch import materialize

# Sentinel category covering all products. A validated category is never an empty string.
_WHOLE_CATALOG = ""
_RANKS_PER_PAGE = 16
_PAGES_PER_CHUNK = 64


def recommend_products(
    lines: DataFrame, count: int = 10, held_out_days: int = 60
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, scored by purchase probability.

    The last ``held_out_days`` are excluded from training so they can be used for evaluation.
    """
    purchases, _, max_date = materialize_with_date_span(
        lines.groupBy("customer_id", "product_id", "category").agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        ),
        "last_date",
    )
    train_df = purchases.filter(col("first_date") <= date_sub(max_date, held_out_days))
    by_category = train_df.withColumn(
        "shelf", explode(array("category", lit(_WHOLE_CATALOG)))
    )
    preferences = materialize(
        by_category.groupBy("customer_id", "shelf").agg(F.count("*").alias("owned"))
    )
    ranked = running_totals(
        by_category.groupBy("shelf", "product_id").agg(F.count("*").alias("buyers")),
        ["shelf"],
        [desc("buyers"), col("product_id")],
        place=lit(1),
    )
    scored = _score_candidates(
        _add_category_weights(preferences), materialize(ranked), count
    )
    key_cols = ["customer_id", "product_id"]
    # Purchases have a null score, which excludes the product from that customer's candidates.
    candidates = (
        group_by_high_cardinality(
            scored.unionByName(train_df.select(*key_cols), allowMissingColumns=True),
            *key_cols
        )
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_bought"))
        .filter("NOT is_bought")
    )
    order_by = [desc("score"), col("product_id")]
    top_products = top_n_per_group(
        candidates, ["customer_id"], order_by, count, "list_rank"
    )
    return top_products.select("customer_id", "list_rank", "product_id", "score")


def _score_candidates(weights: DataFrame, ranked: DataFrame, count: int) -> DataFrame:
    """Return ``(customer_id, product_id, score)`` for all candidates for the top ``count``.

    Excluding purchased products never requires looking past rank ``owned + count`` in a category.
    The score at that rank is therefore a lower bound for all of the customer's recommendations.
    """
    rank = col("place")
    max_rank = col("owned") + count
    score = col("weight") * col("buyers")
    weights = materialize(weights)
    cutoff_products = join_on(
        weights.withColumn("place", max_rank), ranked, ["shelf", "place"]
    )
    thresholds = cutoff_products.groupBy("customer_id").agg(F.max(score).alias("floor"))
    pages = ranked.groupBy("shelf", ceil(rank / _RANKS_PER_PAGE).alias("page")).agg(
        collect_list(struct("place", "product_id", "buyers")).alias("products")
    )
    with_thresholds = join_on(weights, thresholds, "customer_id", "left")
    return (
        join_on(
            _explode_pages(with_thresholds, ceil(max_rank / _RANKS_PER_PAGE)),
            pages,
            ["shelf", "page"],
        )
        .select("customer_id", "owned", "weight", "floor", inline("products"))
        .filter((rank <= max_rank) & (score >= coalesce("floor", lit(0))))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _add_category_weights(preferences: DataFrame) -> DataFrame:
    """Add the ``weight`` that converts a product's buyer count to a customer's purchase probability.

    The whole-catalog row gets the weight of a category the customer has never purchased from.
    """
    owned = col("owned")
    is_whole_catalog = col("shelf") == _WHOLE_CATALOG
    category_totals = preferences.groupBy("shelf").agg(
        F.sum(owned).alias("shelf_sales")
    )
    customer_totals = preferences.filter(is_whole_catalog).select(
        "customer_id", owned.alias("all_owned")
    )
    with_totals = join_on(
        join_on(preferences, category_totals, "shelf"), customer_totals, "customer_id"
    )

    # Two purchases by the same customer share a category more often than two random purchases. The
    # normalized excess is the method-of-moments estimate of the within-customer correlation.
    all_owned = col("all_owned").cast("double")
    total_sales, sum_squared_sales, same_category, repeat_customers = (
        with_totals.filter(~is_whole_catalog)
        .agg(
            F.sum(owned),
            F.sum(owned * col("shelf_sales").cast("double")),
            F.sum(
                when(all_owned > 1, owned / all_owned * (owned - 1) / (all_owned - 1))
            ),
            F.sum(when(all_owned > 1, owned / all_owned)),
        )
        .first()
    )
    chance_rate = sum_squared_sales / total_sales**2 if repeat_customers else 1
    excess = (
        (same_category / repeat_customers - chance_rate) / (1 - chance_rate)
        if chance_rate < 1
        else 0
    )
    correlation = min(max(excess, 0), 0.99)

    affinity = when(is_whole_catalog, 0).otherwise(
        correlation * owned / col("shelf_sales")
    )
    weight = (affinity + (1 - correlation) / (total_sales or 1)) / (
        correlation * all_owned + 1 - correlation
    )
    return with_totals.select(*preferences.columns, weight.alias("weight"))


def _explode_pages(df: DataFrame, num_pages: Column) -> DataFrame:
    """Repeat each row for every ``page`` from 1 to ``num_pages``, splitting long ranges across tasks."""
    start = col("first_page")
    chunk_starts = sequence(lit(1), num_pages, lit(_PAGES_PER_CHUNK))
    pages = sequence(start, least(start + _PAGES_PER_CHUNK - 1, num_pages))
    chunks = df.withColumn("first_page", explode(chunk_starts)).repartition(
        "customer_id", start
    )
    return chunks.withColumn("page", explode(pages))

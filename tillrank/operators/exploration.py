"""Exploratory statistics for purchase data: totals, volumes, distributions and top sellers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, DATE_COL
from tillrank.functions.scalars import coalesce_zero
from tillrank.operators.features import LAST_WEEK_DAYS
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.ranking import top_n_per_group

# 2**13 registers give a standard error of about 1.1%; low cardinalities are almost exact.
HLL_PRECISION_BITS = 13


def summarise_dataset(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return a single row of summary statistics. Expects purchases with non-null dates and ids."""
    return purchases.agg(
        F.count("*").alias("n_purchases"),
        F.count_distinct(CUSTOMER_COL).alias("n_customers"),
        F.count_distinct(ARTICLE_COL).alias("n_articles"),
        F.try_divide(F.count("*"), F.count_distinct(CUSTOMER_COL)).alias(
            "purchases_per_customer"
        ),
        F.try_divide(F.count("*"), F.count_distinct(ARTICLE_COL)).alias(
            "purchases_per_article"
        ),
        F.min(DATE_COL).alias("first_date"),
        F.max(DATE_COL).alias("last_date"),
        F.lit(customers.count()).cast("bigint").alias("n_listed_customers"),
        F.lit(articles.count()).cast("bigint").alias("n_listed_articles"),
    )


def volumes(purchases: DataFrame) -> DataFrame:
    """Count purchases per day and per ISO week number across all years, ignoring null dates."""
    daily_counts = purchases.filter(F.isnotnull(DATE_COL)).groupBy(DATE_COL).count()
    bucketed = daily_counts.select(
        "count",
        F.col(DATE_COL).cast("string").alias("day"),
        F.format_string("%02d", F.weekofyear(DATE_COL)).alias("iso_week"),
    )
    unpivoted = bucketed.unpivot("count", ["day", "iso_week"], "grain", "bucket")
    return unpivoted.groupBy("grain", "bucket").agg(F.sum("count").alias("n_purchases"))


def summarise_customer_behaviour(purchases: DataFrame) -> DataFrame:
    """Return each customer's purchase count, distinct article count and date range.

    Expects purchases with non-null dates and ids.
    """
    return purchases.groupBy(CUSTOMER_COL).agg(
        F.count("*").alias("total_purchases"),
        F.count_distinct(ARTICLE_COL).alias("unique_items"),
        F.min(DATE_COL).alias("first_purchase"),
        F.max(DATE_COL).alias("last_purchase"),
        F.datediff(F.max(DATE_COL), F.min(DATE_COL)).alias("purchase_span_days"),
        (F.count("*") / F.count_distinct(ARTICLE_COL)).alias("purchases_per_item"),
    )


def compute_distribution_measures(purchases: DataFrame) -> DataFrame:
    """Return per-customer and per-article statistics as (measure, value) rows.

    Covers each customer's purchase count, distinct article count and purchase span in days, and
    each article's purchase count.
    """
    customer_stats = summarise_customer_behaviour(purchases).select(
        F.col("total_purchases").alias("customer_purchases"),
        F.col("unique_items").alias("customer_articles"),
        F.col("purchase_span_days").alias("customer_span"),
    )
    article_stats = (
        purchases.groupBy(ARTICLE_COL)
        .count()
        .select(F.lit("article_purchases"), "count")
    )
    return customer_stats.unpivot([], None, "measure", "value").union(article_stats)


def compute_histograms(measures: DataFrame, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each measure's integer values, including empty bins.

    Bins are assigned with integer arithmetic, so a value on an edge always falls into the upper
    bin. Values are pre-aggregated, so the window processes one row per distinct value rather than
    one per customer.
    """
    measure_window = Window.partitionBy("measure")
    value_counts = measures.groupBy("measure", "value").count()
    with_bounds = value_counts.withColumns(
        {
            "low": F.min("value").over(measure_window),
            "high": F.max("value").over(measure_window),
        }
    )
    is_constant = F.col("low") == F.col("high")
    bin_no = F.when(is_constant, bins // 2).otherwise(
        F.expr(f"least((value - low) * {bins} div (high - low), {bins - 1})")
    )
    all_bins = (
        with_bounds.groupBy(
            "measure", "low", "high", bin_no.cast("int").alias("bin_no")
        )
        .agg(F.sum("count").alias("n"))
        .groupBy("measure", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("counts")
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    first_edge = F.when(is_constant, F.col("low") - 0.5).otherwise(F.col("low"))
    value_range = F.when(is_constant, 1).otherwise(F.col("high") - F.col("low"))
    return all_bins.select(
        "measure",
        "bin_no",
        (first_edge + value_range * F.col("bin_no") / bins).alias("lower_edge"),
        (first_edge + value_range * (F.col("bin_no") + 1) / bins).alias("upper_edge"),
        coalesce_zero(F.try_element_at("counts", "bin_no")).alias("n"),
    )


def get_top_categories(
    purchases: DataFrame, articles: DataFrame, n: int = 15
) -> DataFrame:
    """Return the top ``n`` product type names and product group names by purchase count."""
    category_names = articles.select(
        ARTICLE_COL,
        F.col("product_type_name").alias("product_type"),
        F.col("product_group_name").alias("product_group"),
    )
    sales = (
        purchases.groupBy(ARTICLE_COL)
        .count()
        .join(category_names, ARTICLE_COL)
        .unpivot(
            "count", ["product_type", "product_group"], "dimension", "category_name"
        )
        .dropna()
        .groupBy("dimension", "category_name")
        .agg(F.sum("count").alias("n_purchases"))
    )
    top_categories = top_n_per_group(
        sales, ["dimension"], [F.desc("n_purchases"), "category_name"], n
    )
    return top_categories.select("dimension", "place", "category_name", "n_purchases")


def estimate_buyers(purchase_window: PurchaseWindow) -> DataFrame:
    """Return each article's exact purchase count and approximate distinct buyer counts.

    Buyers are counted over all time, the training period and the last week of training.
    HyperLogLog sketches are merged map-side, so the shuffle size depends on the number of articles
    rather than the number of buyers.
    """

    def approx_count_buyers(in_period: Column) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(in_period, F.xxhash64(CUSTOMER_COL)), HLL_PRECISION_BITS
        )
        return F.hll_sketch_estimate(sketch)

    return purchase_window.purchases.groupBy(ARTICLE_COL).agg(
        F.count("*").alias("n_purchases"),
        approx_count_buyers(F.lit(True)).alias("buyers_all"),
        approx_count_buyers(purchase_window.is_training).alias("buyers_training"),
        approx_count_buyers(purchase_window.is_recent(LAST_WEEK_DAYS)).alias(
            "buyers_last_week"
        ),
    )

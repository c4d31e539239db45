"""Recall strategies that cheaply generate a short list of candidate articles per customer.

Throughout this module, ``history`` is the output of ``periods.aggregate_purchase_history`` and
``recent_purchases`` is the output of ``PurchaseWindow.recent``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CATEGORY_COL, CUSTOMER_COL, DATE_COL, PAIR_KEY
from tillrank.functions.arrays import vector_literal
from tillrank.functions.scalars import time_decay, rounded_sort_key
from tillrank.operators.ranking import top_articles_per_customer, top_n_per_group
from tillrank.operators.similarity import (
    TilingConfig,
    to_matrix_cells,
    find_nearest_neighbours,
)
from tillrank.operators.skew import lookup_join, salted_join
from tillrank.session import materialize

POPULARITY_DAYS = 14
NEIGHBOUR_DAYS = 28
REPURCHASE_DECAY = 0.05
POPULARITY_DECAY = 0.1
# Popularity is a weighted sum of time-decayed sales and distinct buyers.
SALES_WEIGHT, BUYERS_WEIGHT = 0.7, 0.3
POSITION_PENALTY = 0.01
ARTICLES_PER_SLICE = 500
BASKET_TILING = TilingConfig(list_cells=256, lists_first=True)
# Each tile returns neighbours for most of its customers, so output size matters as much as input.
CUSTOMER_TILING = TilingConfig(block_cells=400_000, tile_results=400_000)


def get_latest_purchases(history: DataFrame, count: int) -> DataFrame:
    """Return each customer's most recently purchased articles."""
    return top_n_per_group(history, [CUSTOMER_COL], ["days_ago", ARTICLE_COL], count)


def repurchase_candidates(history: DataFrame, count: int = 25) -> DataFrame:
    """Return each customer's latest purchases as candidates, scored by recency."""
    score = time_decay(F.col("days_ago"), REPURCHASE_DECAY)
    return get_latest_purchases(history, count).select(
        *PAIR_KEY, score.alias("repurchase_score")
    )


def normalised_popularity(article_stats: DataFrame) -> Column:
    """Return the max-normalised weighted sum of ``weighted_purchases`` and ``unique_buyers``."""
    raw_score = SALES_WEIGHT * F.col("weighted_purchases") + BUYERS_WEIGHT * F.col(
        "unique_buyers"
    )
    return raw_score / article_stats.agg(F.max(raw_score)).scalar()


def popularity_scores(
    recent_purchases: DataFrame, units_col: str | None = None
) -> DataFrame:
    """Score articles by time-decayed sales and distinct buyers, normalised to a maximum of 1.

    Each row counts as one purchase, unless ``units_col`` names a quantity column.
    """
    weight = time_decay(F.col("days_ago"), POPULARITY_DECAY) * (
        F.col(units_col) if units_col else 1
    )
    article_stats = materialize(
        recent_purchases.groupBy(ARTICLE_COL).agg(
            F.sum(weight).alias("weighted_purchases"),
            F.count_distinct(CUSTOMER_COL).alias("unique_buyers"),
        )
    )
    return article_stats.withColumn(
        "popularity_score", normalised_popularity(article_stats)
    )


def popular_candidates(
    customers: DataFrame, popularity: DataFrame, count: int = 25
) -> DataFrame:
    """Return the same most popular articles for every customer, including past purchases."""
    top_articles = (
        popularity.orderBy(rounded_sort_key("popularity_score").desc(), ARTICLE_COL)
        .limit(count)
        .collect()
    )
    article_ids = F.lit([row[ARTICLE_COL] for row in top_articles]).cast(
        "array<bigint>"
    )
    scores = [
        row.popularity_score * (1 - POSITION_PENALTY * i)
        for i, row in enumerate(top_articles)
    ]
    candidate_cols = F.inline(F.arrays_zip(article_ids, vector_literal(scores))).alias(
        ARTICLE_COL, "popularity_score"
    )
    return (
        customers.select(CUSTOMER_COL).distinct().select(CUSTOMER_COL, candidate_cols)
    )


def aggregate_basket_lines(purchases: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count ``units`` per article and ``basket``, defined as one customer's purchases on a day."""
    basket_id = F.concat_ws(" ", F.unix_date(DATE_COL), CUSTOMER_COL).alias("basket")
    return purchases.groupBy(*extra_group_cols, basket_id, ARTICLE_COL).agg(
        F.count("*").alias("units")
    )


def copurchase_edges(
    purchases: DataFrame, count: int = 30, min_pairs: int = 3
) -> DataFrame:
    """Return each article's most co-purchased articles, scored relative to its top pair count."""
    cells = to_matrix_cells(
        aggregate_basket_lines(purchases), ARTICLE_COL, F.col("basket"), F.col("units")
    )
    neighbours = find_nearest_neighbours(
        cells, count, "product", min_product=min_pairs, tiling=BASKET_TILING
    )
    return neighbours.select(
        F.col("row").alias(ARTICLE_COL),
        F.col("neighbour").alias("neighbour_id"),
        F.col("product").cast("bigint").alias("pair_count"),
        (F.col("product") / F.max("product").over(Window.partitionBy("row"))).alias(
            "score"
        ),
    )


def jaccard_edges(
    purchases: DataFrame, count: int = 30, min_baskets: int = 3
) -> DataFrame:
    """Return each article's nearest neighbours by Jaccard similarity over baskets."""
    cells = to_matrix_cells(
        aggregate_basket_lines(purchases), ARTICLE_COL, F.col("basket"), F.lit(1)
    )
    neighbours = find_nearest_neighbours(
        cells, count, "jaccard", min_product=min_baskets, tiling=BASKET_TILING
    )
    return neighbours.select(
        F.col("row").alias(ARTICLE_COL),
        F.col("neighbour").alias("neighbour_id"),
        F.col("product").cast("bigint").alias("shared_baskets"),
        F.col("score").alias("jaccard"),
    )


def copurchase_candidates(
    history: DataFrame, edges: DataFrame, count: int = 15, n_seeds: int = 10
) -> DataFrame:
    """Return articles co-purchased with each customer's latest articles, excluding those seeds.

    The seed and neighbour lists are short, so they are kept as arrays and only exploded once the
    rows are partitioned by customer.
    """
    neighbour_lists = (
        edges.groupBy(ARTICLE_COL)
        .agg(F.collect_list(F.struct("neighbour_id", "score")).alias("companions"))
        .select(ARTICLE_COL, "companions.neighbour_id", "companions.score")
    )
    candidate_cols = F.inline(F.arrays_zip("neighbour_id", "score")).alias(
        "neighbour_id", "score"
    )
    candidates = (
        lookup_join(
            get_latest_purchases(history, n_seeds), neighbour_lists, ARTICLE_COL
        )
        .withColumn(
            "seeds", F.collect_list(ARTICLE_COL).over(Window.partitionBy(CUSTOMER_COL))
        )
        .select(CUSTOMER_COL, "seeds", candidate_cols)
        .filter(~F.array_contains("seeds", F.col("neighbour_id")))
        .groupBy(CUSTOMER_COL, F.col("neighbour_id").alias(ARTICLE_COL))
        .agg(F.sum("score").alias("copurchase_score"))
    )
    return top_articles_per_customer(candidates, "copurchase_score", count)


def find_similar_customers(
    recent_purchases: DataFrame,
    customers: DataFrame | None = None,
    count: int = 20,
    min_similarity: float = 0.01,
) -> DataFrame:
    """Find neighbours of ``customers`` (default: all) by cosine similarity of recent articles."""
    cells = to_matrix_cells(
        recent_purchases.select(*PAIR_KEY).distinct(),
        CUSTOMER_COL,
        F.col(ARTICLE_COL),
        F.lit(1),
    )
    neighbours = find_nearest_neighbours(
        cells,
        count,
        "cosine",
        probes=customers,
        min_score=min_similarity,
        tiling=CUSTOMER_TILING,
    )
    return neighbours.select(
        F.col("row").alias(CUSTOMER_COL),
        F.col("neighbour").alias("neighbour_id"),
        F.col("product").cast("bigint").alias("n_common"),
        F.col("score").alias("similarity"),
    )


def neighbour_candidates(
    history: DataFrame, neighbours: DataFrame, count: int = 15
) -> DataFrame:
    """Return unpurchased articles, scored by summed similarity of neighbours who bought them."""
    neighbour_purchases = history.select(
        F.col(CUSTOMER_COL).alias("neighbour_id"), ARTICLE_COL
    )
    candidates = (
        salted_join(
            neighbours,
            neighbour_purchases,
            "neighbour_id",
            ARTICLE_COL,
            ARTICLES_PER_SLICE,
        )
        .groupBy(*PAIR_KEY)
        .agg(F.sum("similarity").alias("userknn_score"))
        .join(history, PAIR_KEY, "left_anti")
    )
    return top_articles_per_customer(candidates, "userknn_score", count)


def _get_article_categories(articles: DataFrame) -> DataFrame:
    return articles.select(ARTICLE_COL, CATEGORY_COL).filter(F.isnotnull(CATEGORY_COL))


def top_categories_per_customer(
    history: DataFrame, articles: DataFrame, count: int = 3
) -> DataFrame:
    """Return each customer's top categories by units purchased."""
    category_counts = (
        history.join(_get_article_categories(articles), ARTICLE_COL)
        .groupBy(CUSTOMER_COL, CATEGORY_COL)
        .agg(F.sum("units").alias("n_purchases"))
    )
    return top_n_per_group(
        category_counts, [CUSTOMER_COL], [F.desc("n_purchases"), CATEGORY_COL], count
    )


def top_articles_per_category(
    recent_purchases: DataFrame, articles: DataFrame, count: int = 10
) -> DataFrame:
    """Return the best-selling articles in each category."""
    sales = recent_purchases.groupBy(ARTICLE_COL).agg(F.count("*").alias("n_purchases"))
    category_sales = sales.join(_get_article_categories(articles), ARTICLE_COL).select(
        CATEGORY_COL, ARTICLE_COL, "n_purchases"
    )
    return top_n_per_group(
        category_sales, [CATEGORY_COL], [F.desc("n_purchases"), ARTICLE_COL], count
    )


def category_candidates(
    history: DataFrame, top_categories: DataFrame, top_articles: DataFrame
) -> DataFrame:
    """Return unpurchased bestsellers in a customer's top categories, scored by reciprocal rank."""
    scored_articles = top_articles.select(
        CATEGORY_COL, ARTICLE_COL, (1 / F.col("place")).alias("category_score")
    )
    candidates = lookup_join(
        top_categories.select(CUSTOMER_COL, CATEGORY_COL),
        scored_articles,
        CATEGORY_COL,
        "inner",
    )
    return candidates.join(history, PAIR_KEY, "left_anti").select(
        *PAIR_KEY, "category_score"
    )

"""Filter the purchase log into a modelling dataset and build per-customer purchase lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.arrays import collect_repeated_values
from tillrank.functions.scalars import flag
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.ranking import with_global_row_number
from tillrank.operators.skew import lookup_join


def select_purchases(
    purchase_window: PurchaseWindow, customers: DataFrame, min_sales: int
) -> DataFrame:
    """Return the given customers' purchases in the window, adding ``period`` and ``week``.

    Articles these customers bought fewer than ``min_sales`` times in training are dropped. Any
    article they bought in validation is retained, so the ground truth remains complete.
    """
    customer_purchases = lookup_join(
        purchase_window.window,
        customers.select(CUSTOMER_COL),
        CUSTOMER_COL,
        "left_semi",
    )
    eligible_articles = (
        customer_purchases.groupBy(ARTICLE_COL)
        .agg(
            (
                F.bool_or(purchase_window.is_validation) | (F.count("*") >= min_sales)
            ).alias("sells")
        )
        .filter("sells")
    )
    return lookup_join(
        customer_purchases, eligible_articles, ARTICLE_COL, "left_semi"
    ).select(
        *purchase_window.purchases.columns,
        F.when(purchase_window.is_validation, "val").otherwise("train").alias("period"),
        purchase_window.week.alias("week"),
    )


def summarise_selection(selected_purchases: DataFrame) -> DataFrame:
    """Return each customer's purchase counts per period and validation articles, ascending."""
    pair_counts = selected_purchases.groupBy(*PAIR_KEY).agg(
        F.count_if(F.col("period") == "train").alias("n_train"),
        F.count_if(F.col("period") == "val").alias("n_val"),
    )
    return pair_counts.groupBy(CUSTOMER_COL).agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_val").alias("n_val"),
        collect_repeated_values(ARTICLE_COL, "n_val").alias("purchased_articles"),
    )


def build_ground_truth(val_purchases: DataFrame) -> DataFrame:
    """Collect each customer's ``purchased_articles`` in ascending order, keeping duplicates."""
    pair_counts = val_purchases.groupBy(*PAIR_KEY).count()
    return pair_counts.groupBy(CUSTOMER_COL).agg(
        collect_repeated_values(ARTICLE_COL, "count").alias("purchased_articles")
    )


def build_purchase_histories(train_purchases: DataFrame) -> DataFrame:
    """Collect each customer's distinct articles (ascending) and all purchases (newest first)."""
    daily_counts = train_purchases.groupBy(*PAIR_KEY, "days_ago").count()
    histories = daily_counts.groupBy(CUSTOMER_COL).agg(
        collect_repeated_values(ARTICLE_COL, "count", F.col("days_ago")).alias(
            "recent_articles"
        )
    )
    distinct_articles = F.sort_array(F.array_distinct("recent_articles"))
    return histories.select(
        CUSTOMER_COL, distinct_articles.alias("purchased_articles"), "recent_articles"
    )


def build_id_index(
    df: DataFrame, key_col: str, index_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive indices to the distinct values of ``key_col`` in ascending order."""
    return with_global_row_number(
        df.select(key_col).distinct(), [key_col], index_col, start
    )


def build_matrix_entries(
    interactions: DataFrame,
    customer_index: DataFrame,
    article_index: DataFrame,
    recent_days: int = 28,
) -> DataFrame:
    """Add user-item matrix indices to interactions and flag those with a recent purchase."""
    entries = lookup_join(
        lookup_join(interactions, customer_index, CUSTOMER_COL),
        article_index,
        ARTICLE_COL,
    )
    is_recent = flag(F.col("days_ago") <= recent_days)
    return entries.select(
        *PAIR_KEY, "user_idx", "item_idx", "units", is_recent.alias("is_recent")
    )

"""Jobs that profile the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.operators import exploration, quality
from tillrank.operators.periods import PurchaseWindow, filter_complete_purchases
from tillrank.sources.shop import ShopDataset


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the full purchase history."""
    shop = ShopDataset(spark, data_dir)
    return exploration.summarise_dataset(
        filter_complete_purchases(shop["purchases"]), shop["shoppers"], shop["articles"]
    )


def purchase_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by day and by ISO week number to show trends and seasonality."""
    return exploration.volumes(ShopDataset(spark, data_dir)["purchases"])


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers by purchase count, distinct articles and active span, and articles by sales."""
    purchases_df = filter_complete_purchases(ShopDataset(spark, data_dir)["purchases"])
    return exploration.compute_histograms(
        exploration.compute_distribution_measures(purchases_df)
    )


def top_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 product types and top 15 product groups by purchase count."""
    shop = ShopDataset(spark, data_dir)
    return exploration.get_top_categories(shop["purchases"], shop["articles"])


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's purchase count, distinct articles and active span."""
    return exploration.summarise_customer_behaviour(
        filter_complete_purchases(ShopDataset(spark, data_dir)["purchases"])
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unmatched keys, and report the sizes of the training and validation splits.

    Review this before training: it shows how many rows will be ignored, and how many validation
    customers have no purchase history to base recommendations on.
    """
    shop = ShopDataset(spark, data_dir)
    return quality.check_purchases(
        shop["purchases"], shop["shoppers"], shop["articles"]
    )


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type that fits each column of the three main tables."""
    shop = ShopDataset(spark, data_dir)
    profile_df = quality.profile_columns(
        {t: shop[t] for t in ("purchases", "shoppers", "articles")}
    )
    return quality.with_narrow_types(profile_df).select(
        "table_name",
        "column_name",
        "n_distinct",
        "min_value",
        "max_value",
        "narrow_type",
    )


def approx_article_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's distinct buyer count in three periods, with one small shuffle."""
    return exploration.estimate_buyers(
        PurchaseWindow(ShopDataset(spark, data_dir)["purchases"])
    )

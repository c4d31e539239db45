"""Jobs that select the customers, articles and time periods used for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL
from tillrank.functions.scalars import SEED
from tillrank.operators import activity, dataset
from tillrank.operators.periods import PurchaseWindow, aggregate_purchase_history
from tillrank.operators.quality import downcast_columns
from tillrank.session import materialize, side_by_side
from tillrank.sources.shop import ShopDataset
from tillrank.sources.workspace import Workspace


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase count and active weeks over the last 24 weeks."""
    return activity.profile_activity(
        PurchaseWindow(ShopDataset(spark, data_dir)["purchases"])
    )


def activity_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity levels used to stratify the customer sample."""
    return activity.describe_strata(customer_activity(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct customers per training week."""
    return activity.count_by_week(
        PurchaseWindow(ShopDataset(spark, data_dir)["purchases"])
    )


def sample_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = activity.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Flag a reproducible stratified sample of at most half the customers.

    Returns one row per customer in the window. ``cold_pick`` flags 15% of the target, drawn from
    customers with a single purchase so that models see cold-start cases. ``regular_pick`` flags
    the remainder, allocated proportionally across activity levels.
    """
    profiles = materialize(
        customer_activity(spark, data_dir).select(
            CUSTOMER_COL, "total_purchases", "activity_level"
        )
    )
    return activity.flag_stratified_sample(
        profiles, min(target, profiles.count() // 2), seed=seed
    )


def _write_dataset(
    shop: ShopDataset,
    workspace: Workspace,
    purchases: DataFrame,
    customers: DataFrame,
    metadata: dict,
) -> DataFrame:
    """Validate and write the selected purchases with their dimensions, ground truth and metadata.

    Returns the per-customer summary from which the ground truth is derived.
    """
    if not purchases.filter(F.isnull(CUSTOMER_COL) | F.isnull(ARTICLE_COL)).isEmpty():
        raise ValueError("A selected purchase lacks its customer or article.")
    summary = materialize(dataset.summarise_selection(purchases))
    tables = workspace.write_all(
        train_purchases=purchases.filter(F.col("period") == "train").drop("period"),
        val_purchases=purchases.filter(F.col("period") == "val").drop("period"),
        shoppers=shop["shoppers"].join(customers, CUSTOMER_COL, "left_semi"),
        articles=shop["articles"].join(
            purchases.select(ARTICLE_COL).distinct(), ARTICLE_COL, "left_semi"
        ),
        ground_truth=summary.filter(F.col("n_val") > 0).select(
            CUSTOMER_COL, "purchased_articles"
        ),
    )
    row_counts = side_by_side(
        shop.spark, {name: table.count for name, table in tables.items()}
    )
    n_validation_only = summary.filter(F.col("n_train") == 0).count()
    workspace.report(
        "dataset",
        {
            **metadata,
            "customers": customers.count(),
            "rows": row_counts,
            "validation_customers_without_training": n_validation_only,
            "all_validation_customers_have_training": n_validation_only == 0,
        },
    )
    return summary


def prepare_sampled_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: int = activity.SAMPLE_SIZE,
    min_sales: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Write a 24-week dataset for a stratified customer sample, with a time-based split.

    Writes ``train_purchases``, ``val_purchases``, ``ground_truth``, ``customer_activity``, the
    matching ``shoppers`` and ``articles``, ``sample.json`` and ``dataset.json``. Returns each
    sampled customer's purchase counts and validation articles.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    purchase_window = PurchaseWindow(shop["purchases"])
    flagged = activity.flag_stratified_sample(
        materialize(activity.profile_activity(purchase_window)), target, seed=seed
    )
    sample = workspace.write(
        "customer_activity", flagged.filter("cold_pick OR regular_pick")
    )
    strata = activity.describe_strata(sample).collect()
    workspace.report("sample", {row.activity_level: row.asDict() for row in strata})

    purchases = materialize(
        dataset.select_purchases(purchase_window, sample, min_sales)
    )
    parameters = {
        "target": target,
        "cold_start_percent": activity.COLD_START_PERCENT,
        "min_sales": min_sales,
        "seed": seed,
    }
    summary = _write_dataset(
        shop, workspace, purchases, sample, purchase_window.dates() | parameters
    )
    return (
        sample.select(CUSTOMER_COL, "total_purchases")
        .join(summary, CUSTOMER_COL, "left")
        .fillna(0)
        .withColumn("purchased_articles", F.coalesce("purchased_articles", F.array()))
    )


def prepare_active_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = 91,
    active_days: int = 29,
    min_sales: int = 2,
) -> DataFrame:
    """Write a 13-week dataset for all recently active customers, with a time-based split.

    Writes ``train_purchases``, ``val_purchases``, ``ground_truth``, the matching ``shoppers`` and
    ``articles``, and ``dataset.json``. Returns the selected purchases with their period and week.
    """
    shop = ShopDataset(spark, data_dir)
    purchase_window = PurchaseWindow(shop["purchases"], window_days)
    active_customers = materialize(
        purchase_window.since(active_days).select(CUSTOMER_COL).distinct()
    )
    purchases = materialize(
        dataset.select_purchases(purchase_window, active_customers, min_sales)
    )
    parameters = {"active_days": active_days, "min_sales": min_sales}
    _write_dataset(
        shop,
        Workspace(spark, output_dir),
        purchases,
        active_customers,
        purchase_window.dates() | parameters,
    )
    return purchases


def validation_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units purchased per customer and article in the validation period, unfiltered."""
    validation = PurchaseWindow(ShopDataset(spark, data_dir)["purchases"]).validation
    return validation.groupBy(CUSTOMER_COL, ARTICLE_COL).agg(
        F.count("*").alias("units")
    )


def narrow_purchase_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purchases with each numeric column downcast to the smallest type that fits its range.

    Integer casts are lossless. Prices are cast to single precision, which rounds nearly all of
    them to about seven significant digits.
    """
    downcast_purchases = downcast_columns(ShopDataset(spark, data_dir)["purchases"])
    return Workspace(spark, output_dir).write("narrowed_purchases", downcast_purchases)


def purchase_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each training customer's distinct articles and full purchase list, newest first."""
    training = PurchaseWindow(ShopDataset(spark, data_dir)["purchases"]).training
    return Workspace(spark, output_dir).write(
        "purchase_histories", dataset.build_purchase_histories(training)
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sparse customer-article interaction matrix and its ID-to-index mappings."""
    workspace = Workspace(spark, output_dir)
    history = materialize(
        aggregate_purchase_history(
            PurchaseWindow(ShopDataset(spark, data_dir)["purchases"]).training
        )
    )
    indexes = workspace.write_all(
        customer_index=dataset.build_id_index(history, CUSTOMER_COL, "user_idx"),
        article_index=dataset.build_id_index(history, ARTICLE_COL, "item_idx"),
    )
    return workspace.write(
        "interaction_matrix", dataset.build_matrix_entries(history, **indexes)
    )

"""Candidate labelling, class-balanced train/validation splits and label statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import SEED, flag, coalesce_zero
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.sampling import with_draw_order
from tillrank.operators.skew import lookup_join

# The positive class weight is slightly below the negative-to-positive ratio. The default ratio
# applies when there are no positives.
POSITIVE_WEIGHT_FACTOR = 0.9
DEFAULT_CLASS_RATIO = 1.5


def deduplicate_pairs(labelled: DataFrame) -> DataFrame:
    """Return one row per (customer, article) pair, keeping the highest label."""
    return labelled.groupBy(*PAIR_KEY).agg(F.max("label").alias("label"))


def union_subsets(subsets: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate each labelled set and union the results, with the set's name in ``subset``."""
    tagged_subsets = (
        deduplicate_pairs(pairs).select(F.lit(name).alias("subset"), "*")
        for name, pairs in subsets.items()
    )
    return reduce(DataFrame.union, tagged_subsets)


def with_labels(candidates: DataFrame, purchase_window: PurchaseWindow) -> DataFrame:
    """Label candidates from the customer's validation purchases, or training purchases if there are none.

    Labels and features of 'training_only' customers come from the same purchases, which causes
    label leakage. Evaluate rankers on 'validation' customers.
    """
    pair_labels = purchase_window.window.groupBy(*PAIR_KEY).agg(
        F.max(flag(~purchase_window.is_validation)).alias("train_label"),
        F.max(flag(purchase_window.is_validation)).alias("val_label"),
    )
    val_customers = purchase_window.validation_customers.withColumn(
        "returns", F.lit(True)
    )
    train_label = coalesce_zero("train_label")
    val_label = coalesce_zero("val_label")
    return lookup_join(
        candidates.join(pair_labels, PAIR_KEY, "left"), val_customers, CUSTOMER_COL
    ).select(
        *candidates.columns,
        train_label.alias("train_label"),
        val_label.alias("val_label"),
        F.when(F.col("returns"), "validation")
        .otherwise("training_only")
        .alias("user_type"),
        F.when(F.col("returns"), val_label).otherwise(train_label).alias("label"),
    )


def split_and_balance(
    labelled: DataFrame,
    validation_percent: int = 15,
    positive_percent: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified split (``subset``) and a downsampling flag (``kept``), with exact counts.

    ``labelled`` should be materialized. Both subsets keep all their positives and downsample
    negatives so that positives make up ``positive_percent``. One random ordering per label drives
    both steps: the first rows go to 'val', and the first negatives of each subset are kept.
    """
    n_positive = labelled.filter(F.col("label") == 1).count()
    n_val_positive = (validation_percent * n_positive + 50) // 100

    def get_negative_quota(positive_count: int) -> int:
        return positive_count * (100 - positive_percent) // positive_percent

    random_rank = F.col("draw")
    val_size = F.expr(f"({validation_percent} * stratum_size + 50) div 100")
    max_kept_rank = F.when(
        random_rank <= val_size, get_negative_quota(n_val_positive)
    ).otherwise(val_size + get_negative_quota(n_positive - n_val_positive))
    return with_draw_order(labelled, PAIR_KEY, "label", "split", seed).select(
        *labelled.columns,
        F.when(random_rank <= val_size, "val").otherwise("train").alias("subset"),
        ((F.col("label") == 1) | (random_rank <= max_kept_rank)).alias("kept"),
    )


def positive_weight(positives: float, negatives: float) -> float:
    """Return the loss weight of the positive class relative to the negative class."""
    return POSITIVE_WEIGHT_FACTOR * (
        negatives / positives if positives else DEFAULT_CLASS_RATIO
    )


def summarise_subsets(labelled: DataFrame) -> DataFrame:
    """Return the size, class balance and positive class weight of each subset."""
    counts = labelled.groupBy("subset").agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct(CUSTOMER_COL).alias("n_customers"),
        F.count_distinct(ARTICLE_COL).alias("n_articles"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )
    class_ratio = F.coalesce(
        F.try_divide("n_negative", "n_positive"), F.lit(DEFAULT_CLASS_RATIO)
    )
    return counts.withColumns(
        {
            "positive_ratio": F.col("n_positive") / F.col("n_pairs"),
            "pairs_per_customer": F.col("n_pairs") / F.col("n_customers"),
            "positives_per_customer": F.col("n_positive") / F.col("n_customers"),
            "positive_weight": POSITIVE_WEIGHT_FACTOR * class_ratio,
        }
    )


def count_labels_by_entity(labelled: DataFrame) -> DataFrame:
    """Count pairs and positives per customer and per article within each subset."""
    entity_ids = labelled.select(
        "subset",
        "label",
        F.col(CUSTOMER_COL).alias("customer"),
        F.col(ARTICLE_COL).cast("string").alias("article"),
    )
    return (
        entity_ids.unpivot(["subset", "label"], None, "entity", "entity_id")
        .groupBy("subset", "entity", "entity_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .withColumn("positive_ratio", F.col("n_positive") / F.col("n_pairs"))
    )

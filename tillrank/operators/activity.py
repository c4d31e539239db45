"""Customer activity profiling and stratified sampling by activity level."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.columns import CUSTOMER_COL, DATE_COL
from tillrank.functions.scalars import SEED
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.sampling import with_draw_order
from tillrank.operators.statistics import with_global_aggregate

# Minimum purchase count for each activity level.
ACTIVITY_LEVELS = {"low": 1, "medium": 6, "high": 11, "very_high": 21, "extreme": 51}
SAMPLE_SIZE = 50_000
COLD_START_PERCENT = 15


def profile_activity(purchase_window: PurchaseWindow) -> DataFrame:
    """Compute each customer's purchase count, active weeks and activity level in the window."""
    total_purchases = F.col("total_purchases")
    level = F.coalesce(
        *(
            F.when(total_purchases >= threshold, name)
            for name, threshold in reversed(ACTIVITY_LEVELS.items())
        )
    )
    return (
        purchase_window.window.select(CUSTOMER_COL, purchase_window.week.alias("week"))
        .groupBy(CUSTOMER_COL)
        .agg(
            F.count("*").alias("total_purchases"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count_distinct("week").cast("int").alias("active_weeks"),
        )
        .withColumn("week_span", F.col("last_week") - F.col("first_week") + 1)
        .withColumn("activity_level", level)
    )


def describe_strata(activity: DataFrame) -> DataFrame:
    """Compute customer counts and purchase statistics per activity level, plus an 'all' row.

    The exact median needs little memory: it keeps one counter per distinct purchase count, and n
    purchases yield fewer than sqrt(2n) distinct counts.
    """
    total_purchases = F.col("total_purchases")
    strata = activity.rollup("activity_level").agg(
        F.count("*").alias("n_customers"),
        F.count_if(total_purchases == 1).alias("n_cold_start"),
        F.avg(total_purchases).alias("mean_purchases"),
        F.median(total_purchases).alias("median_purchases"),
        F.min(total_purchases).alias("min_purchases"),
        F.max(total_purchases).alias("max_purchases"),
        F.stddev_samp(total_purchases).alias("std_purchases"),
        F.avg("active_weeks").alias("mean_active_weeks"),
    )
    return with_global_aggregate(strata, F.max("n_customers")).select(
        F.coalesce("activity_level", F.lit("all")).alias("activity_level"),
        "n_customers",
        (F.col("n_customers") / F.col("overall")).alias("share"),
        *strata.columns[2:],
    )


def count_by_week(purchase_window: PurchaseWindow) -> DataFrame:
    """Count purchases and distinct customers per training week."""
    return purchase_window.training.groupBy(purchase_window.week.alias("week")).agg(
        F.min(DATE_COL).alias("first_date"),
        F.max(DATE_COL).alias("last_date"),
        F.count("*").alias("n_purchases"),
        F.count_distinct(CUSTOMER_COL).alias("n_customers"),
    )


def allocate_level_quotas(
    level_sizes: dict[str, int], sample_size: int
) -> dict[str, int]:
    """Allocate the sample across activity levels in proportion to their size.

    Quotas are rounded half to even, and the largest quota absorbs the rounding difference.
    """
    population_size = max(sum(level_sizes.values()), 1)
    quotas = {
        level: round(Fraction(sample_size * level_sizes.get(level, 0), population_size))
        for level in ACTIVITY_LEVELS
    }
    largest_level = max(quotas, key=lambda level: (level in level_sizes, quotas[level]))
    quotas[largest_level] += sample_size - sum(quotas.values())
    return quotas


def flag_stratified_sample(
    activity: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    cold_start_percent: int = COLD_START_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``cold_pick`` and ``regular_pick`` sample flags to a materialized activity table.

    The cold-start sample is drawn from single-purchase customers, and the regular sample from
    every level in proportion to its size. The samples are independent, so a customer can be in
    both and the combined sample can be slightly smaller than ``sample_size``.
    """
    cold_start_size = cold_start_percent * sample_size // 100
    level_sizes = dict(activity.groupBy("activity_level").count().collect())
    quotas = allocate_level_quotas(level_sizes, sample_size - cold_start_size)
    quota = F.coalesce(
        *(F.when(F.col("activity_level") == level, n) for level, n in quotas.items())
    )
    ranked_customers = with_draw_order(
        activity, [CUSTOMER_COL], "activity_level", "regular", seed
    )
    cold_start_customers = activity.filter(F.col("total_purchases") == 1)
    cold_start_sample = with_draw_order(
        cold_start_customers, [CUSTOMER_COL], "activity_level", "cold start", seed
    )
    cold_start_sample = cold_start_sample.filter(
        F.col("draw") <= cold_start_size
    ).select(CUSTOMER_COL, F.lit(True).alias("cold"))
    return ranked_customers.join(cold_start_sample, CUSTOMER_COL, "left").select(
        *activity.columns,
        F.isnotnull("cold").alias("cold_pick"),
        (F.col("draw") <= quota).alias("regular_pick"),
    )

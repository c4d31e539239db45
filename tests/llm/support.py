"""Helpers for building small synthetic DataFrames to test the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block component count digest doc document draw host ids key label length node number "
    "original part path payload piece point rule score size spans start turns unwanted verdict"
).split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if f"{name} " not in schema
    }
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count: int, seed: int, **kwargs: str) -> str:
    return " ".join(words(count, seed, **kwargs))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)

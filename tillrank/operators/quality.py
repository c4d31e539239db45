"""Data quality checks and column profiles to review before training."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, DATE_COL
from tillrank.functions.scalars import flag, coalesce_zero
from tillrank.operators.periods import PurchaseWindow
from tillrank.session import create_small_dataframe

FLOAT_MAX = float(np.finfo(np.float32).max)

# Downcast targets for each numeric type, with their (min, max) bounds.
NARROW_TYPES = {
    "bigint": {
        "tinyint": (-(2**7), 2**7 - 1),
        "smallint": (-(2**15), 2**15 - 1),
        "int": (-(2**31), 2**31 - 1),
    },
    "double": {"float": (-FLOAT_MAX, FLOAT_MAX)},
}


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(coalesce_zero(check).alias(name) for name, check in checks.items())
    )
    return totals.unpivot([], None, "check_name", "n")


def check_purchases(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count nulls, orphan keys, and the purchases and customers in each train/validation split."""
    purchase_window = PurchaseWindow(purchases)

    def count_orphan_keys(key: str, dimension_df: DataFrame) -> DataFrame:
        return (
            purchases.filter(F.isnotnull(key))
            .groupBy(key)
            .count()
            .join(dimension_df, key, "left_anti")
        )

    customer_counts = purchase_window.window.groupBy(CUSTOMER_COL).agg(
        F.count_if(~purchase_window.is_validation).alias("train"),
        F.count_if(purchase_window.is_validation).alias("val"),
    )
    train_count = F.col("train")
    val_count = F.col("val")
    check_results = [
        _aggregate_checks(
            purchases,
            rows=F.count("*"),
            null_date=F.count_if(F.isnull(DATE_COL)),
            null_customer=F.count_if(F.isnull(CUSTOMER_COL)),
            null_article=F.count_if(F.isnull(ARTICLE_COL)),
            null_price=F.count_if(F.isnull("price")),
        ),
        _aggregate_checks(
            count_orphan_keys(CUSTOMER_COL, customers), unknown_customer=F.sum("count")
        ),
        _aggregate_checks(
            count_orphan_keys(ARTICLE_COL, articles), unknown_article=F.sum("count")
        ),
        _aggregate_checks(
            customer_counts,
            train_rows=F.sum(train_count),
            val_rows=F.sum(val_count),
            train_customers=F.count_if(train_count > 0),
            val_customers=F.count_if(val_count > 0),
            val_only_customers=F.count_if(train_count == 0),
            val_1=F.count_if(val_count == 1),
            val_2_to_5=F.count_if(val_count.between(2, 5)),
            val_6_plus=F.count_if(val_count >= 6),
        ),
    ]
    return reduce(DataFrame.union, check_results)


def _profile_type_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return (
        "double" if isinstance(data_type, FractionalType) else data_type.simpleString()
    )


def _to_typed_struct(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct, using whichever bigint, double or string field is lossless."""
    field_types = {"whole": "bigint", "real": "double", "text": "string"}
    type_name, value = _profile_type_name(field.dataType), F.col(field.name)
    if type_name == "date":
        type_name, value = "bigint", F.unix_date(value)
    target_type = type_name if type_name in field_types.values() else "string"
    return F.struct(
        F.lit(column_index).alias("column_no"),
        *(
            (value if dtype == target_type else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts and the numeric range per column.

    Uses one scan and one aggregation by value, regardless of the number of columns.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        fields = list(enumerate(df.schema, len(column_metadata)))
        column_metadata += [
            (index, name, field.name, _profile_type_name(field.dataType))
            for index, field in fields
        ]
        unpivoted_dfs.append(
            df.select(
                F.inline(
                    F.array(
                        *(_to_typed_struct(index, field) for index, field in fields)
                    )
                )
            )
        )
    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_no", "whole", "real", "text")
        .count()
    )
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_not_null = F.isnotnull(numeric_value) | F.isnotnull("text")
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(~is_not_null, F.col("count"))).alias("n_null"),
        F.count_if(is_not_null).alias("n_distinct"),
        F.sum(F.length("text") * F.col("count")).alias("n_chars"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    metadata_df = create_small_dataframe(
        value_counts.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string, kind string",
    )
    is_numeric = F.col("kind").isin(*NARROW_TYPES)
    return metadata_df.join(column_stats, "column_no", "left").select(
        "table_name",
        "column_name",
        "kind",
        *(
            coalesce_zero(count_col).alias(count_col)
            for count_col in ("n_rows", "n_null", "n_distinct")
        ),
        F.when(F.col("kind") == "string", coalesce_zero("n_chars")).alias("n_chars"),
        *(
            F.when(is_numeric, F.col(bound_col)).alias(bound_col)
            for bound_col in ("min_value", "max_value")
        ),
    )


def with_narrow_types(profile: DataFrame) -> DataFrame:
    """Add ``narrow_type``, the smallest type whose bounds strictly contain each column's range.

    Low-cardinality string columns are marked as ``category``.
    """
    type_name = F.col("kind")
    downcast_cases = [
        F.when(
            (type_name == wide_type)
            & (F.col("min_value") > low)
            & (F.col("max_value") < high),
            narrow_type,
        )
        for wide_type, type_bounds in NARROW_TYPES.items()
        for narrow_type, (low, high) in type_bounds.items()
    ]
    cardinality = F.col("n_distinct") + flag(F.col("n_null") > 0)
    category_case = F.when(
        (type_name == "string") & (2 * cardinality < F.col("n_rows")), "category"
    )
    return profile.withColumn(
        "narrow_type", F.coalesce(*downcast_cases, category_case, type_name)
    )


def downcast_columns(df: DataFrame) -> DataFrame:
    """Downcast numeric columns. Strings are left as is, since Parquet dictionary-encodes them."""
    type_names = {field.name: _profile_type_name(field.dataType) for field in df.schema}
    numeric_cols = [
        name for name, type_name in type_names.items() if type_name in NARROW_TYPES
    ]
    min_max_exprs = (F.array(F.min(name), F.max(name)) for name in numeric_cols)
    (ranges,) = df.agg(F.struct(*min_max_exprs)).first()
    for name, (min_value, max_value) in zip(numeric_cols, ranges, strict=True):
        type_bounds = (
            NARROW_TYPES[type_names[name]].items() if min_value is not None else ()
        )
        candidate_types = (
            narrow_type
            for narrow_type, (low, high) in type_bounds
            if low < min_value and max_value < high
        )
        df = df.withColumn(
            name, F.col(name).cast(next(candidate_types, type_names[name]))
        )
    return df

"""Test helpers for comparing results against DuckDB and pandas reference implementations."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillrank.sources.shop import TABLE_SCHEMAS

PAIR_KEY = ["customer_id", "article_id"]


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str, **tables: pa.Table | pd.DataFrame) -> pa.Table:
    """Run a DuckDB query over the retail tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if Path(f"{data_dir}/{name}.parquet").exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def read_table(data_dir: str | Path, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}").to_pandas()


def write_retail_dataset(
    data_dir: Path, **tables: list[dict] | list[tuple] | pa.Table
) -> str:
    """Write a retail dataset, leaving omitted tables empty. Requires an active Spark session."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema, rows = to_arrow_schema(StructType.fromDDL(ddl)), tables.get(name, [])
        if isinstance(rows, list):
            records = [
                r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows
            ]
            rows = pa.Table.from_pylist(records, schema)
        pq.write_table(rows.cast(schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame written, checkpointed, counted or collected."""
    plans, dataframe_cls = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                dataframe_cls, name, wrap_action(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(wrap_action(dataframe_cls.write.fget))
        )
        yield plans


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    if not len(actual):
        return
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            )
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        expected_col = expected_col.cast(actual_col.type)
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def mean_auc(scores: pd.DataFrame, score_col: str = "pred_score") -> float:
    """Return the mean AUC over customers with both positive and negative labels."""
    aucs = []
    for _, rows in scores.groupby("customer_id"):
        positive, negative = (
            rows[score_col][rows.label == label].to_numpy() for label in (1, 0)
        )
        if len(positive) and len(negative):
            aucs.append((np.sign(positive[:, None] - negative).mean() + 1) / 2)
    return float(np.mean(aucs))


def map_at_12(
    scores: pd.DataFrame, score_col: str = "pred_score", max_positives: float = np.inf
) -> float:
    """Return MAP@12 over customers with at least one hit in their top 12.

    Each customer's precision sum is divided by their positive count, capped at ``max_positives``.
    """
    ranked = scores.assign(key=-scores[score_col].round(9)).sort_values(
        ["key", "article_id"]
    )
    average_precisions = []
    for _, labels in ranked.groupby("customer_id").label:
        hit_ranks = np.flatnonzero(labels.to_numpy()[:12]) + 1
        if len(hit_ranks):
            average_precisions.append(
                sum((i + 1) / rank for i, rank in enumerate(hit_ranks))
                / min(labels.sum(), max_positives)
            )
    return float(np.mean(average_precisions or [0]))

"""Completed steps clean up their shuffle files and obsolete checkpoints."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from tillrank.session import (
    materialize,
    get_shared_dir,
    side_by_side,
    create_small_dataframe,
)
from tillrank.sources.workspace import Workspace
from tillrank.streaming import copurchases
from tillrank.streaming.copurchases import CopurchaseCounter


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def list_checkpoints(spark):
    get_shared_dir(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def test_materialize_removes_shuffle_files(spark):
    initial_files = list_shuffle_files(spark)
    counts_df = (
        spark.range(100)
        .selectExpr("id % 7 AS key")
        .groupBy("key")
        .count()
        .repartition(3)
    )
    materialized_df = materialize(counts_df)
    assert list_shuffle_files(spark) <= initial_files
    assert sorted(materialized_df.collect()) == sorted(counts_df.collect())


def test_copurchase_batch_removes_its_checkpoints(spark, tmp_path):
    rows = [(date(2024, 3, 1), "a", article_id) for article_id in (1, 1, 2)]
    batch_df = create_small_dataframe(
        spark, rows, "t_dat date, customer_id string, article_id bigint"
    )
    counter = CopurchaseCounter(Workspace(spark, str(tmp_path)))
    initial_checkpoints = list_checkpoints(spark)
    counter.apply(batch_df, 0)
    assert list_checkpoints(spark) <= initial_checkpoints
    assert counter.current(min_count=1).collect() == [(1, 2, 2)]


def test_large_batch_is_processed_in_chunks_with_integer_basket_ids(
    spark, tmp_path, monkeypatch
):
    def make_batch(*article_ids):
        rows = [
            (date(2024, 3, day), "a", article_id)
            for day in (1, 2)
            for article_id in article_ids
        ]
        return create_small_dataframe(
            spark, rows, "t_dat date, customer_id string, article_id bigint"
        )

    def spy(entries_df):
        calls.append(
            (
                dict(entries_df.dtypes)["feature"],
                len(list_checkpoints(spark) - initial_checkpoints),
            )
        )
        return original_fn(entries_df)

    counter = CopurchaseCounter(Workspace(spark, str(tmp_path)))
    counter.apply(make_batch(1, 2), 0)
    calls = []
    original_fn = copurchases.added_products
    initial_checkpoints = list_checkpoints(spark)
    monkeypatch.setattr(copurchases, "added_products", spy)
    monkeypatch.setattr(copurchases, "WAVE_LINES", 1)
    counter.apply(make_batch(1, 3), 1)
    # Each chunk starts with checkpoints of the batch, its own basket IDs and prior chunks' results.
    assert calls == [("bigint", 2), ("bigint", 3)]
    assert sorted(counter.current(min_count=1).collect()) == [
        (1, 2, 4),
        (1, 3, 4),
        (2, 3, 2),
    ]

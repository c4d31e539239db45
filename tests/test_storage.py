from itertools import product
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, read_table
from tillrank.__main__ import main
from tillrank.plans import ingestion
from tillrank.session import get_shared_dir, create_small_dataframe
from tillrank.sources.csv_tables import read_csv, write_csv
from tillrank.sources.running_table import IncrementalTable, sum_by_keys
from tillrank.sources.shop import ShopDataset, read_first_existing
from tillrank.sources.workspace import Workspace


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    fragments = ["", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "é ", "null", "N/A"]
    fragments += ["\0", "\ufeff", "\u2028"]
    values = [None, "x" * 50_000, *map("".join, product(fragments, repeat=3))]
    schema = "before string, id int, after string"
    df = create_small_dataframe(
        spark, [(value, i, value) for i, value in enumerate(values)], schema
    )
    write_csv(df, str(tmp_path / "t"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t"), schema).toArrow(), df.toArrow()
    )


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path / "t.csv"), "a int, b int").collect()


def test_dimensions_round_trip_through_export_and_load(spark, odd_shop, tmp_path):
    ingestion.export_dimensions(spark, odd_shop, str(tmp_path))
    profile = ingestion.load_dimensions(spark, str(tmp_path), str(tmp_path)).collect()
    for table in ingestion.DIMENSION_TABLES:
        assert_same_rows(
            pq.read_table(tmp_path / f"{table}.parquet"),
            pq.read_table(f"{odd_shop}/{table}.parquet"),
        )
    assert len(profile) == 32
    for table, column, *stats in profile:
        values = read_table(odd_shop, f"{table}.parquet")[column]
        char_count = values.str.len().sum() if values.dtype == object else None
        assert stats == [len(values), values.isna().sum(), values.nunique(), char_count]


def test_stage_is_reused_only_if_completed_with_same_inputs(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "first inputs")
    workspace.write("numbers", spark.range(9))
    with pytest.raises(SparkRuntimeException):
        workspace.write("numbers", spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert workspace.stage("numbers", lambda: spark.range(1)).count() == 1
    assert workspace.stage("numbers", lambda: spark.range(2)).count() == 1
    other_workspace = Workspace(spark, str(tmp_path), "other inputs")
    assert other_workspace.stage("numbers", lambda: spark.range(3)).count() == 3
    assert workspace.stage("numbers", lambda: spark.range(4)).count() == 4


def test_workspace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "articles"))
    with pytest.raises(FileExistsError):
        Workspace(spark, str(tmp_path)).write("articles", spark.range(1))
    assert len(read_table(tmp_path, "articles")) == 9


def test_incremental_table_upsert_is_idempotent_across_compactions(spark, tmp_path):
    schema = "key int, n bigint"
    table = IncrementalTable(
        spark, str(tmp_path), schema, sum_by_keys("key"), fold_after=2
    )
    assert table.read().count() == 0
    create_small_dataframe(spark, [(0, 100)], schema).write.parquet(
        str(tmp_path / "2-2")
    )
    for batch_id in (1, 1, 2, 3, 2, 4, 6, 6):
        table.upsert(
            batch_id, create_small_dataframe(spark, [(0, 1), (batch_id, 1)], schema)
        )
    assert dict(table.read().collect()) == {0: 5, 1: 1, 2: 1, 3: 1, 4: 1, 6: 1}
    assert table.unmerged_rows(before=4).groupBy().sum("n").first()[0] == 6
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(5, create_small_dataframe(spark, [], schema))


def test_errors_identify_missing_inputs(spark, small_shop, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "purchases.parquet"))
    with pytest.raises(
        ValueError, match="lacks the column customer_id.*articles.parquet does not"
    ):
        ShopDataset(spark, str(tmp_path)).validate("purchases", "articles")
    missing_path = str(tmp_path / "nowhere")
    assert read_first_existing(
        spark, [missing_path, f"{small_shop}/stop_words.parquet"]
    ).columns == ["word"]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_first_existing(spark, [missing_path])


def test_import_shop_builds_dataset_from_raw_files(spark, small_shop, tmp_path):
    raw_dir = tmp_path / "raw files"
    data_dir = str(tmp_path / "shop")
    ingestion.export_dimensions(spark, small_shop, str(raw_dir))
    (raw_dir / "purchases.csv").write_text("header\n2024-03-01,c,07,0.5,2\nbroken\n")
    (raw_dir / "photos" / "000").mkdir(parents=True)
    (raw_dir / "photos" / "000" / "0000000007.jpg").write_bytes(b"pixels")
    main(["import_shop", "--data", str(raw_dir), "--output", data_dir])
    ShopDataset(spark, data_dir).validate(
        "purchases", "articles", "shoppers", "article_photos"
    )
    assert [row[1:] for row in ShopDataset(spark, data_dir)["purchases"].collect()] == [
        ("c", 7, 0.5, 2)
    ]
    assert ShopDataset(spark, data_dir)["article_photos"].first()[::2] == (
        "000/0000000007.jpg",
        b"pixels",
    )
    assert read_table(data_dir, "quarantine").line.tolist() == ["broken"]


def test_workspace_defaults_to_unique_path_in_shared_dir(spark):
    assert Workspace(spark).folder.startswith(get_shared_dir(spark))
    assert Workspace(spark).folder != Workspace(spark).folder


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

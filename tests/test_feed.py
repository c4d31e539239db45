from datetime import UTC, date, datetime

import pytest

from tests.support import assert_same_rows, read_table, run_sql, write_retail_dataset
from tillrank.plans import ingestion, ingestion_sql
from tillrank.sources import feed
from tillrank.sources.running_table import IncrementalTable

NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)

# Synthetic feed lines, most of them deliberately malformed, with their expected status.
FEED_LINE_CASES = [
    ("2024-02-29,Ab,007,-1.50,02", "ok"),
    (" 2024-03-01\t, c ,1,1e3,1\r", "ok"),
    ("2024-03-01,c,1,1", "bad_shape"),
    ("2024-03-01,c,1,1,1,", "bad_shape"),
    (" ", "bad_shape"),
    ("2023-02-29,,x,1,x", "bad_date"),
    ("2024-3-1,c,1,1,1", "bad_date"),
    ("2024-03-01\n,c,1,1,1", "bad_date"),
    ("2024-03-01, ,x,1,x", "bad_customer"),
    (f"2024-03-01,c,{'1' * 19},1,1", "bad_article"),
    ("2024-03-01,c,١٢,1,1", "bad_article"),
    ("2024-03-01,c,1,1,100", "bad_channel"),
]


def test_lines_get_first_matching_validation_status(spark, tmp_path):
    raw_lines = ["header", *(line for line, _ in FEED_LINE_CASES), "", None]
    feed_rows = [
        ("a.csv", line_no, NOON, line) for line_no, line in enumerate(raw_lines, 1)
    ]
    data_dir = write_retail_dataset(tmp_path / "shop", purchase_feed=feed_rows * 2)
    output_dir = tmp_path / "out"
    for _ in range(2):
        rows = sorted(
            ingestion.ingest_purchase_csv(spark, data_dir, str(output_dir)).collect()
        )
    assert [row.status for row in rows] == [status for _, status in FEED_LINE_CASES]
    assert rows[0][3:] == (date(2024, 2, 29), "Ab", 7, -1.5, 2)
    assert rows[1][3:] == (date(2024, 3, 1), "c", 1, None, 1)
    assert rows[-1][3:] == (None,) * 5
    assert len(read_table(output_dir, "accepted_purchases")) == 2
    assert sorted(read_table(output_dir, "quarantine").line) == sorted(
        line for line, _ in FEED_LINE_CASES[2:]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(1, 301))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    rows = feed.read_lines(session, str(tmp_path)).collect()
    assert len(rows) == 600
    assert all(row.line == f"{row.file_name[-5]}{row.line_no}" for row in rows)


@pytest.mark.parametrize("stopped", ["purchase_history", "merged_lines"])
def test_history_upsert_resumes_from_first_unmerged_day(
    spark, tmp_path, monkeypatch, stopped
):
    raw_lines = ["2024-03-04,a,1,,1", "1024-01-01,a,1,,1", "2024-03-06,b,1,,1"]
    data_dir = write_retail_dataset(
        tmp_path / "shop",
        purchases=[(date(2024, 3, 1), "a", 1, 0.1, 1)] * 2,
        purchase_feed=[
            (f"{i}.csv", 2, NOON.replace(day=5 + i), line)
            for i, line in enumerate(raw_lines)
        ],
    )
    output_dir = str(tmp_path / "out")
    original_upsert = IncrementalTable.upsert

    def fail_on_second_day(table, batch_id, changes_df):
        if table.folder.endswith(stopped) and len(table.batches()) == 2:
            raise InterruptedError
        original_upsert(table, batch_id, changes_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "upsert", fail_on_second_day)
        ingestion.upsert_purchase_history(spark, data_dir, output_dir)
    for _ in range(2):
        history_df = ingestion.upsert_purchase_history(spark, data_dir, output_dir)
        assert_same_rows(
            history_df.toArrow(), run_sql(data_dir, ingestion_sql.MERGED_HISTORY)
        )
    assert min(history_df.collect())[:5] == (
        "a",
        1,
        4,
        date(1024, 1, 1),
        date(2024, 3, 4),
    )


def test_history_upsert_handles_late_files_and_equal_timestamps(spark, tmp_path):
    timestamps = [datetime(1970, 1, 1, tzinfo=UTC), NOON, NOON.replace(hour=13)]
    timestamps += [
        NOON.replace(hour=11),
        NOON.replace(hour=13),
        NOON.replace(year=2001),
    ]
    feed_rows = [
        (f"{i}.csv", 2, timestamp, "2024-03-04,a,1,,1")
        for i, timestamp in enumerate(timestamps)
    ]
    for num_files in (2, 3, 6, 6):
        data_dir = write_retail_dataset(
            tmp_path / "shop", purchase_feed=feed_rows[:num_files]
        )
        history_df = ingestion.upsert_purchase_history(
            spark, data_dir, str(tmp_path / "out")
        )
        assert history_df.first().units == num_files

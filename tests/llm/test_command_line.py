import pytest

from tests.support import read_table
from tillrank.llm.__main__ import main


def test_help_lists_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicates" in help_text and "read_table" not in help_text


def test_job_writes_result(spark, small_shop, tmp_path):
    main(["benchmark_leaks", f"--data={small_shop}", f"--result={tmp_path / 'leaks'}"])
    documents = read_table(small_shop, "documents.parquet")
    assert sorted(read_table(tmp_path, "leaks").doc_id) == sorted(documents.doc_id)

from pathlib import Path

import corpus_pipeline
from tests.llm.support import random_text
from tests.support import read_table
from tillrank.session import create_small_dataframe

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, corpus_dir: Path, **tables: list[tuple]) -> str:
    for name in corpus_pipeline.INPUT_TABLES:
        df = create_small_dataframe(spark, tables.get(name, []), SCHEMAS[name])
        df.selectExpr("*", "1 AS spans", "2 AS node").write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_text(55, 100)
    benchmark_item = random_text(20, 101)
    texts = {i: random_text(80 + i, i) for i in range(30)} | {30: None, 31: ""}
    # Synthetic low-quality documents: text with a run of symbols after every word.
    low_quality = {i: random_text(80, i).replace(" ", "### ") for i in range(40, 60)}
    duplicates = {60: texts[0], 61: f"{texts[1]} end"}
    with_repeats = {i: f"{random_text(90, i)}{i}{passage}{i % 10}" for i in (62, 63)}
    contaminated = {64: f"{random_text(50, 64)} {benchmark_item} {random_text(50, 65)}"}
    corpus = texts | low_quality | duplicates | with_repeats | contaminated
    corpus_dir = write_corpus(
        spark,
        tmp_path / "corpus",
        documents=[(i, text, None, "web", None) for i, text in corpus.items()],
        labels=[(i, int(i in texts), 0) for i in [*texts, *low_quality][2:-2]],
        benchmark=[(1, benchmark_item), (None, None)],
    )
    output_dir = tmp_path / "output"
    chunks = corpus_pipeline.run(spark, corpus_dir, str(output_dir)).toPandas()

    filtered, deduplicated, trimmed, decontaminated = (
        read_table(output_dir, name) for name in STAGE_NAMES[:4]
    )
    assert set(filtered.doc_id) == corpus.keys() - low_quality.keys()
    assert set(deduplicated.doc_id) == set(filtered.doc_id) - duplicates.keys()
    without_repeats = {i: text.replace(passage, "") for i, text in with_repeats.items()}
    assert (
        dict(zip(trimmed.doc_id, trimmed.text))
        == texts | without_repeats | contaminated
    )
    assert trimmed.n_chars.equals(trimmed.text.str.len())
    assert set(decontaminated.doc_id) == set(chunks.doc_id) == {*texts, *with_repeats}
    columns = list(read_table(corpus_dir, "documents.parquet"))
    assert all(
        list(stage) == columns
        for stage in (filtered, deduplicated, trimmed, decontaminated)
    )

    output_files = sorted(output_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, corpus_dir, str(output_dir)).count() == len(
        chunks
    )
    assert sorted(output_dir.rglob("*.parquet")) == output_files


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0

"""Jobs that run the corpus operators on a folder of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.llm.chat import format_conversations
from tillrank.llm.decontamination import find_leaks
from tillrank.llm.language import fit_language_model
from tillrank.llm.near_duplicates import MinMaxHashConfig, find_near_duplicate_groups
from tillrank.llm.packing import token_ids_checksum, pack_documents
from tillrank.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from tillrank.llm.repeats import find_repeats, remove_byte_spans
from tillrank.llm.tables import checkpoint, read_table, repartition_texts
from tillrank.llm.top_k import quantise, top_k_search
from tillrank.llm.url_filter import apply_url_rules
from tillrank.llm.warc_reader import read_warc, resolve_revisits
from tillrank.llm.warc_writer import parse_page_id, write_warc

URL_RULES_SQL = """
VALUES ('net', '/', 'block'),
       ('example.net', '/en/', 'allow'),
       ('example.com', '/de/', 'block'),
       ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th vector, quantised to steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding")).alias("embedding")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text."""
    text = F.coalesce("document.text", F.lit(""))
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_repeats(documents, length=400).select(
        "document.doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans(text, F.col("spans")), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    records = read_warc(spark, write_warc(read_table(spark, folder, "pages")))
    payload_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    record_metadata = checkpoint(
        records.withColumns(payload_columns).drop("payload", "path", "url")
    )
    return resolve_revisits(record_metadata, list(payload_columns)).select(
        parse_page_id(F.col("record_id")).alias("page_id"),
        *payload_columns,
        "record_type",
        parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    checksum = token_ids_checksum(F.col("ids"), F.col("length")).alias("ids_crc32")
    return pack_documents(read_table(spark, folder, "documents"), window=1024).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, 4)
    prediction = fit_language_model(documents.filter(~is_held_out)).predict(
        spark, F.col("text")
    )
    return (
        repartition_texts(documents.select("doc_id", "text"))
        .select("doc_id", is_held_out.alias("held_out"), prediction.alias("guess"))
        .select(
            "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
        )
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text, dropping duplicates and earlier snapshots."""
    return format_conversations(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum similarity."""
    documents = read_table(spark, folder, "documents")
    leaks = find_leaks(documents, read_table(spark, folder, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    is_contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return (
        documents.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select("doc_id", is_contaminated, "n_items", "similarity")
        .fillna(0, ["n_items", "similarity"])
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return (
        repartition_texts(documents.select("doc_id", "text"))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            model.score(F.col("text")).alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    config = MinMaxHashConfig(shingle_words=4, percent=80)
    return find_near_duplicate_groups(read_table(spark, folder, "documents"), config)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES_SQL``. Unmatched pages are allowed."""
    return apply_url_rules(read_table(spark, folder, "pages"), spark.sql(URL_RULES_SQL))

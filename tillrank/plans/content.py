"""Jobs that build content features from article text, categories, photos and embeddings."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.operators import encoding, images, taste, text
from tillrank.operators.periods import PurchaseWindow, aggregate_purchase_history
from tillrank.operators.skew import lookup_join
from tillrank.session import materialize, ensure_min_partitions
from tillrank.sources.shop import EMBEDDING_SIZE, ShopDataset
from tillrank.sources.workspace import Workspace

log = logging.getLogger(__name__)


def article_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article's text columns into one lower-case document."""
    return text.corpus(ShopDataset(spark, data_dir)["articles"])


def article_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-article TF-IDF for the 100 most frequent informative unigrams and bigrams."""
    shop = ShopDataset(spark, data_dir)
    return text.tfidf(
        text.corpus(ensure_min_partitions(shop["articles"])), shop["stop_words"]
    ).cells()


def article_text_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 20-dimensional, unit-length text embedding for each article.

    ``kept_length`` measures how much of an article's TF-IDF vector is retained after dimensionality
    reduction, and ``explained_variance`` how much of the whole catalogue's variance is retained.
    """
    shop = ShopDataset(spark, data_dir)
    vectors_df = text.text_vectors(shop["articles"], shop["stop_words"])
    return Workspace(spark, output_dir).write("article_text_vectors", vectors_df)


def category_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode seven categorical columns of the article catalogue."""
    return encoding.frequency_codes(ShopDataset(spark, data_dir)["articles"])


def customer_vector_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding of each customer's purchases in the training period."""
    shop = ShopDataset(spark, data_dir)
    history_df = materialize(
        aggregate_purchase_history(PurchaseWindow(shop["purchases"]).training)
    )
    return taste.mean_profiles(history_df, shop["article_vectors"], EMBEDDING_SIZE)


def semantic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the diversity of each customer's purchases by pairwise cosine distance."""
    shop = ShopDataset(spark, data_dir)
    history_df = materialize(
        aggregate_purchase_history(PurchaseWindow(shop["purchases"]).training)
    )
    return taste.diversity(history_df, shop["article_vectors"])


def _record_feature_names(
    workspace: Workspace, feature_group: str, names: Sequence[str]
) -> None:
    workspace.report(
        "feature_names", workspace.read_report("feature_names") | {feature_group: names}
    )


def _candidates(shop: ShopDataset, source: str | None) -> DataFrame:
    if source:
        return shop.spark.read.parquet(source)
    return shop["nominations"].select(*PAIR_KEY).distinct()


def add_semantic_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
) -> DataFrame:
    """Add user-item similarity, semantic diversity and category frequencies to the candidates.

    ``source`` is the Parquet path of customer-article pairs, such as a feature matrix, to enrich
    instead of the ``nominations`` table. Without article vectors, the candidates are unchanged.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    candidates_df = enriched_df = _candidates(shop, source)
    if "article_vectors" in shop:
        vectors_df = shop["article_vectors"]
        articles_df = shop["articles"]
        history_df = materialize(
            aggregate_purchase_history(PurchaseWindow(shop["purchases"]).training)
        )
        enriched_df = taste.with_semantic_features(
            candidates_df, history_df, vectors_df, EMBEDDING_SIZE, articles_df
        )
    else:
        log.warning("There are no article vectors; the candidates stay as they are.")
    feature_cols = [
        name for name in enriched_df.columns if name not in candidates_df.columns
    ]
    output_df = workspace.write(
        "semantic_features", enriched_df.select(*candidates_df.columns, *feature_cols)
    )
    _record_feature_names(workspace, "semantic", feature_cols)
    return output_df


def resolve_photo_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each article's photo path using the three supported filename patterns."""
    shop = ShopDataset(spark, data_dir)
    return images.photo_paths(shop["articles"], shop["article_photos"])


def embed_article_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: images.PhotoEncoder = images.COLOUR_HISTOGRAM,
) -> DataFrame:
    """Write one photo embedding per article, whether its file is valid, corrupt or missing.

    Corrupt files get a zero vector, and missing files are imputed with the mean of all others.
    Writes ``photo_embeddings``, which is reused on reruns, and status counts to ``photos.json``.
    """
    shop = ShopDataset(spark, data_dir)
    fingerprint = (
        shop.signature("articles", "article_photos"),
        encoder.name,
        encoder.size,
    )
    workspace = Workspace(spark, output_dir, fingerprint)

    def compute_embeddings() -> DataFrame:
        articles_df = shop["articles"]
        photos_df = shop["article_photos"]
        encoded_df = images.encode_photos(
            images.photo_paths(articles_df, photos_df), photos_df, encoder
        )
        return images.fill_missing_photos(
            articles_df, materialize(encoded_df), encoder.size
        )

    embeddings_df = workspace.stage("photo_embeddings", compute_embeddings)
    status_counts = {"ok": 0, "broken": 0, "missing": 0}
    status_counts.update(embeddings_df.groupBy("status").count().collect())
    workspace.report(
        "photos",
        {"found": status_counts["ok"] + status_counts["broken"], **status_counts},
    )
    return embeddings_df


def attach_image_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
) -> DataFrame:
    """Add each candidate's image embedding, imputing missing embeddings with the mean.

    ``source`` is the Parquet path of customer-article pairs to enrich instead of ``nominations``.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    candidates_df = materialize(_candidates(shop, source))
    vectors_df = shop["article_vectors"]
    mean_embedding = images.mean_over_pairs(candidates_df, vectors_df, EMBEDDING_SIZE)
    output_df = workspace.write(
        "image_features", images.with_vectors(candidates_df, vectors_df, mean_embedding)
    )
    _record_feature_names(workspace, "image", ["imputed", "embedding"])
    return output_df


def reduce_image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each article's image embedding to 16 dimensions with PCA."""
    shop = ShopDataset(spark, data_dir)
    return images.principal_components(
        shop["articles"], shop["article_vectors"], EMBEDDING_SIZE
    )

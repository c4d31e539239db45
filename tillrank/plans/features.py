"""Jobs that compute ranking features and prepare them as model inputs."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.operators import candidates, encoding, features
from tillrank.operators.codes import Codes
from tillrank.operators.labels import deduplicate_pairs
from tillrank.operators.periods import PurchaseWindow
from tillrank.plans.labels import labelled_subsets
from tillrank.session import materialize, side_by_side
from tillrank.sources.shop import EMBEDDING_SIZE, ShopDataset, read_first_existing
from tillrank.sources.workspace import Workspace

INPUT_TABLES = ("purchases", "shoppers", "articles")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, recency, diversity, demographic and trend features per training customer."""
    shop = ShopDataset(spark, data_dir)
    sales = features.summarise_sales(PurchaseWindow(shop["purchases"]).training)
    customers = features.build_customer_features(
        sales, shop["shoppers"], shop["articles"]
    )
    return customers.drop("favourite_category")


def article_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, price, recency, trend, popularity and category features per sold article."""
    shop = ShopDataset(spark, data_dir)
    sales = features.summarise_sales(PurchaseWindow(shop["purchases"]).training)
    return features.build_article_features(sales, shop["articles"])


def pair_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase history, recency and price features for each input candidate pair.

    Customer IDs are encoded as integers for all joins and aggregations, since these are much
    smaller than the original strings.
    """
    shop = ShopDataset(spark, data_dir)
    training = PurchaseWindow(shop["purchases"]).training
    articles = shop["articles"]
    candidate_pairs = shop["nominations"].select(*PAIR_KEY)
    id_encoder = Codes.of(
        candidate_pairs.union(training.select(*PAIR_KEY)), CUSTOMER_COL
    )
    training = materialize(
        id_encoder.encode(training.select(*PAIR_KEY, "days_ago", "price"), CUSTOMER_COL)
    )
    sales = materialize(features.summarise_sales(training))
    feature_tables = features.build_customer_purchase_features(
        sales, articles
    ), features.build_article_features(sales, articles)
    encoded_pairs = id_encoder.encode(candidate_pairs, CUSTOMER_COL, "left").distinct()
    pair_features = features.PurchaseHistory(training, sales, *feature_tables).describe(
        encoded_pairs
    )
    history_features = pair_features.select(
        *PAIR_KEY, *features.FEATURE_FAMILIES["pair_history"]
    )
    return id_encoder.decode(history_features, CUSTOMER_COL, "left")


def pair_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's input candidates by each strategy's score and by strategy count."""
    candidate_pool = materialize(
        candidates.merge(ShopDataset(spark, data_dir)["nominations"])
    )
    return features.with_rank_features(candidate_pool).select(
        *PAIR_KEY, *features.FEATURE_FAMILIES["pair_rank"]
    )


def load_or_build_history(
    shop: ShopDataset, purchase_window: PurchaseWindow, workspace: Workspace
) -> features.PurchaseHistory:
    """Load the sales summary and both feature tables, building any that are not yet complete."""
    customers = shop["shoppers"]
    articles = shop["articles"]
    sales = workspace.stage(
        "sales_summary", features.summarise_sales, purchase_window.training
    )
    feature_tables = workspace.stage_all(
        customer_features=lambda: features.build_customer_features(
            sales, customers, articles
        ),
        article_features=lambda: features.build_article_features(sales, articles),
    )
    return features.PurchaseHistory(
        purchase_window.training, sales, *feature_tables.values()
    )


def write_matrix_report(matrix: DataFrame, workspace: Workspace) -> None:
    """Write reports with the feature matrix's size and its feature names by family."""
    families = features.FEATURE_FAMILIES
    workspace.report("feature_names", families)
    counts = {family: len(names) for family, names in families.items()}
    workspace.report(
        "feature_matrix",
        {"rows": matrix.count(), "features": sum(counts.values()), "families": counts},
    )


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Write the feature matrix for all candidates, with missing values imputed.

    Candidates are read from the first existing path in ``sources``, either as per-strategy rows or
    as a merged pool. Defaults to the input ``nominations`` table, falling back to the pool in the
    output directory.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir, shop.signature(*INPUT_TABLES))
    candidate_pool = read_first_existing(
        spark, sources or [shop.path("nominations"), workspace.path("candidates")]
    )
    if "strategy" in candidate_pool.columns:
        candidate_pool = materialize(candidates.merge(candidate_pool))
    history = load_or_build_history(shop, PurchaseWindow(shop["purchases"]), workspace)
    matrix = workspace.write(
        "feature_matrix", features.assemble_matrix(candidate_pool, history)
    )
    write_matrix_report(matrix, workspace)
    return matrix


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customer and article features on the training pairs, including label correlation."""
    shop = ShopDataset(spark, data_dir)
    sales = materialize(
        features.summarise_sales(PurchaseWindow(shop["purchases"]).training)
    )
    train_features = features.with_entity_features(
        deduplicate_pairs(shop["train_pairs"]),
        materialize(
            features.build_customer_features(sales, shop["shoppers"], shop["articles"])
        ),
        materialize(features.build_article_features(sales, shop["articles"])),
    )
    return features.profile_features(
        train_features, features.feature_names("customer", "article")
    )


def impute_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages and article codes from the training pairs, and label-encode both sets' codes."""
    shop = ShopDataset(spark, data_dir)
    return encoding.fill_and_index(
        materialize(labelled_subsets(shop)), shop["shoppers"], shop["articles"]
    )


def standardise_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise demographics and image embeddings, fitting on the training pairs only."""
    shop = ShopDataset(spark, data_dir)
    pairs = materialize(labelled_subsets(shop))
    demographics = shop["shoppers"].select(
        CUSTOMER_COL, F.array(*features.DEMOGRAPHIC_COLS).alias("user_values")
    )
    embeddings = shop["article_vectors"].select(
        ARTICLE_COL, F.col("embedding").alias("image_values")
    )
    standardise = partial(encoding.standard_scores, pairs)
    tasks = {
        "user_values": lambda: standardise(
            demographics, len(features.DEMOGRAPHIC_COLS)
        ),
        "image_values": lambda: standardise(embeddings, EMBEDDING_SIZE),
    }
    scaled_tables, scalers = zip(*side_by_side(spark, tasks).values(), strict=True)
    scaler_params = dict(zip(tasks, map(asdict, scalers), strict=True))
    Workspace(spark, output_dir).report("scaling", scaler_params)
    return features.with_entity_features(pairs, *scaled_tables).select(
        "subset", *PAIR_KEY, *tasks
    )

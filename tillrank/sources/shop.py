"""Schemas and readers for a shop's input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillrank.sources import files

EMBEDDING_SIZE = 64

TABLE_SCHEMAS = {
    "purchases": (
        "t_dat date, customer_id string, article_id bigint, price double, sales_channel_id int"
    ),
    "purchase_feed": "file_name string, line_no bigint, written_at timestamp, line string",
    "shoppers": (
        "customer_id string, fn float, active float, club_member_status string, "
        "fashion_news_frequency string, age float, postal_code string"
    ),
    "articles": (
        "article_id bigint, product_code bigint, prod_name string, "
        "product_type_no int, product_type_name string, product_group_name string, "
        "graphical_appearance_no int, graphical_appearance_name string, "
        "colour_group_code int, colour_group_name string, "
        "perceived_colour_value_id int, perceived_colour_value_name string, "
        "perceived_colour_master_id int, perceived_colour_master_name string, "
        "department_no int, department_name string, index_code string, index_name string, "
        "index_group_no int, index_group_name string, section_no int, section_name string, "
        "garment_group_no int, garment_group_name string, detail_desc string"
    ),
    "article_photos": "path string, modified_at timestamp, content binary",
    "article_vectors": "article_id bigint, embedding array<float>",
    "nominations": "customer_id string, article_id bigint, strategy string, score double",
    "train_pairs": "customer_id string, article_id bigint, label int",
    "eval_pairs": "customer_id string, article_id bigint, label int",
    "model_scores": "customer_id string, article_id bigint, model string, pred_score double",
    "stop_words": "word string",
}


class ShopDataset:
    """A directory that stores each table as a Parquet file or directory, ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def __contains__(self, table_name: str) -> bool:
        return files.exists(self.spark, self.path(table_name))

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def validate(self, *table_names: str) -> None:
        """Raise a ``ValueError`` listing all missing tables and missing or mistyped columns."""
        errors = []
        for table_name in table_names:
            if table_name not in self:
                errors.append(f"{self.path(table_name)} does not exist")
                continue
            actual_types = dict(self.spark.read.parquet(self.path(table_name)).dtypes)
            errors += [
                f"{table_name} lacks the column {field.name} {field.dataType.simpleString()}"
                for field in StructType.fromDDL(TABLE_SCHEMAS[table_name])
                if actual_types.get(field.name) != field.dataType.simpleString()
            ]
        if errors:
            raise ValueError(f"Unusable input: {'; '.join(errors)}.")

    def signature(self, *table_names: str) -> list[tuple]:
        """Return a fingerprint that changes whenever any of the tables changes."""
        return [
            (path, *files.signature(self.spark, path))
            for path in map(self.path, table_names)
        ]


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet table at the first path that exists."""
    for path in paths:
        if files.exists(spark, path):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"None of these tables exists: {', '.join(paths)}")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir, write_retail_dataset
from tillrank.session import build_session
from tillrank.sources.shop import TABLE_SCHEMAS

NULLABLE_COLUMNS = {
    "purchases": ["t_dat", "customer_id", "article_id", "price"],
    "shoppers": ["age", "fn", "postal_code"],
    "articles": [
        "prod_name",
        "product_type_no",
        "product_type_name",
        "section_no",
        "section_name",
    ],
    "article_vectors": ["embedding"],
    "nominations": ["score"],
    "model_scores": ["pred_score"],
}
TABLES_ALLOWING_DUPLICATES = [
    "purchases",
    "purchase_feed",
    "nominations",
    "train_pairs",
    "eval_pairs",
    "model_scores",
]


@pytest.fixture(scope="session")
def spark():
    """Spark session in a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_shop():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_retail_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_shop(spark, shop, tmp_path_factory):
    """Retail dataset with extra nulls, duplicate rows and key skew.

    One customer and one article each account for a third of the purchases and nominations.
    """
    rng = np.random.default_rng(7)
    tables = {name: pq.read_table(f"{shop}/{name}.parquet") for name in TABLE_SCHEMAS}

    def overwrite_random_values(name, column, fraction, value):
        table = tables[name]
        mask = pa.array(rng.random(len(table)) < fraction)
        values = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
        tables[name] = table.set_column(
            table.column_names.index(column), column, values
        )

    for key in ("customer_id", "article_id"):
        hot_key = tables["eval_pairs"][key][0].as_py()
        overwrite_random_values("purchases", key, 1 / 3, hot_key)
        overwrite_random_values("nominations", key, 1 / 3, hot_key)
    for name, columns in NULLABLE_COLUMNS.items():
        for column in columns:
            overwrite_random_values(name, column, 0.03, None)
    for name in TABLES_ALLOWING_DUPLICATES:
        num_rows = len(tables[name])
        tables[name] = tables[name].take(
            rng.permutation(num_rows + num_rows // 10) % num_rows
        )
    return write_retail_dataset(tmp_path_factory.mktemp("odd"), **tables)

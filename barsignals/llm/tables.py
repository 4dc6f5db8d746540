"""Read the corpus tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )

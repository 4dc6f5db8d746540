"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.llm.tables import DOCUMENTS_SCHEMA

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    """row_key host label size draw copies kept score name hash place count removed
    threshold target root _hot _salt _seat_0 a.b""".split()
)


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions.

    Each row has an id and text, optionally followed by language and source.
    """
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioustrnl")
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    duplicate_row = (first_id + 4, generate_text(9001, 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n "),
        (first_id + 3, generate_text(9002, 60_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(9003, 60)),
        (None, generate_text(9004, 60)),
        (None, None),
    ]


def run_documents_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
    )
    return pa.table(connection.sql(sql))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toJSON()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))

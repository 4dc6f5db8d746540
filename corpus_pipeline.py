"""Corpus pipeline that turns raw documents into a training batch plan.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the TABLES directory contains
``documents.parquet``. Each stage's output is written as Parquet to the session's shared directory
and read back by the next stage. All stages but the last return input rows with the schema
unchanged. Every stage processes untruncated texts, accepts null ids and arbitrarily named extra
columns, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barsignals.llm.exact_dedup import find_exact_duplicates
from barsignals.llm.language import fit_profiles, filter_by_language_score
from barsignals.llm.mixing import plan_mix
from barsignals.llm.near_dedup import find_near_duplicates
from barsignals.llm.packing import plan_batches
from barsignals.llm.queries import source_weights
from barsignals.llm.rows import filter_kept_documents
from barsignals.llm.tables import read_documents
from barsignals.llm.tokenizer import Tokenizer
from barsignals.session import build_session, new_work_path
from barsignals.sources.tables import write_table


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the labels.

    Texts that are null, empty or contain no letters are dropped. A null label only excludes its
    row from training.
    """
    return filter_by_language_score(docs, fit_profiles(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null text counts as empty."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the largest id per near-duplicate group.

    Null and blank texts form one group.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    A document sampled twice yields two identical rows. A null source is treated as its own source,
    and null text as empty.
    """
    return plan_mix(docs, source_weights).documents()


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the sequences of each document copy to batches.

    A null or empty text yields one row with no batch.
    """
    return plan_batches(docs, Tokenizer(spark).count("text")).drop("row_key")


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialized table."""
    work_dir = new_work_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the plan of batches")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)

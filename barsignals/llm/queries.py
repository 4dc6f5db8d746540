"""Queries that run each corpus operator on its full table with production settings.

Every query takes ``(spark, folder)``.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.sql import with_columns
from barsignals.llm.exact_dedup import find_exact_duplicates
from barsignals.llm.katz import fit_katz
from barsignals.llm.language import fit_profiles, identify_languages
from barsignals.llm.line_frequency import remove_frequent_lines
from barsignals.llm.main_text import extract_main_text
from barsignals.llm.mixing import Weights, plan_mix
from barsignals.llm.near_dedup import find_near_duplicates
from barsignals.llm.packing import plan_batches
from barsignals.llm.tables import read_documents, read_pages
from barsignals.llm.text import in_fold
from barsignals.llm.text_statistics import STATISTIC_COLUMNS, add_text_statistics
from barsignals.llm.tokenizer import Tokenizer


def source_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language and spans, with a quarter ``held_out`` from training."""
    docs = with_columns(read_documents(spark, folder), held_out=in_fold("doc_id", 4, 2))
    profiles = fit_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    mix = plan_mix(read_documents(spark, folder), source_weights)
    return mix.assignments().selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a batch and slot to each document's sequences, based on BPE token counts."""
    docs = read_documents(spark, folder)
    return plan_batches(docs, Tokenizer(spark).count("text")).drop("row_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, folder)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, with a seventh ``held_out`` from training."""
    model = fit_katz(
        read_documents(spark, folder), f"NOT {in_fold('doc_id', 7, 2)}", order=3
    )
    return model.score().selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.statistics.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document's length, repetition and content beyond its source's frequent lines."""
    annotated = remove_frequent_lines(
        add_text_statistics(read_documents(spark, folder))
    )
    base_failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return annotated.selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "n_removed_lines",
        "n_removed_words",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among those with the same text."""
    return find_exact_duplicates(read_documents(spark, folder)).drop(
        "identity", "row_key"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its near-duplicate group, identified by the retained document's id."""
    results = find_near_duplicates(read_documents(spark, folder))
    return results.selectExpr(
        "doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )

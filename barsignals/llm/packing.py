"""Batch sequences of similar length, using bucket boundaries that minimise padding.

The boundaries are chosen by dynamic programming over the global histogram of sequence lengths.
Within a bucket, sequences are numbered in hash order and split into batches that fit a token budget.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, array, with_columns
from barsignals.llm.arrays import lengths_to_offsets
from barsignals.llm.rows import ROW_KEY
from barsignals.operators.joins import join_lookup
from barsignals.operators.ordered import SkewAwareWindow, row_number
from barsignals.session import get_target_parallelism, checkpoint


def plan_batches(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of ``docs`` (``doc_id``, ``text``) to batches, with one row per sequence.

    A sequence is ``n_tokens`` tokens of a document beginning at ``start``. Documents longer than
    ``max_length`` are split into several sequences, never truncated. Each sequence is padded to the
    ``padded_length`` of its ``bucket`` and occupies a ``slot`` in batch ``batch_id``. No batch
    exceeds ``batch_tokens`` tokens including padding, and only a bucket's last batch can be partial.

    Duplicate rows are all assigned, and numbered from 0 by ``copy``. A document without tokens gets
    one row with a null bucket and batch. Null ids are allowed, and empty input returns no rows.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must hold the longest sequence, and there must be a bucket"
        )
    doc_lengths = docs.select(
        F.expr(ROW_KEY).alias("row_key"), F.coalesce(n_tokens, F.lit(0)).alias("n")
    )
    distinct_docs = checkpoint(
        aggregate(doc_lengths, ["row_key", "bigint(n) AS n"], copies="count(*)")
    )
    chunks = with_columns(
        with_columns(
            distinct_docs,
            start=f"explode(sequence(0L, greatest(n - 1, 0L), {max_length}L))",
        ),
        n_tokens=f"int(least(n - start, {max_length}))",
    )
    histogram = aggregate(chunks.filter("n > 0"), ["n_tokens"], sequences="sum(copies)")
    lengths, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("n_tokens")
    )

    boundaries = optimal_boundaries(lengths, counts, buckets) or [max_length]
    bucket_counts = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, [0, *boundaries], "right")]
    )
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes))

    bucket_cases = " ".join(
        f"WHEN n_tokens <= {boundary} THEN {i}" for i, boundary in enumerate(boundaries)
    )
    sequences = with_columns(
        with_columns(chunks, copy="explode(sequence(0L, copies - 1))"),
        bucket=f"CASE WHEN n_tokens = 0 THEN -1 {bucket_cases} END",
        draw=f"xxhash64({seed}L, row_key, copy, start)",
    ).drop("n", "copies")
    slice_bits = get_target_parallelism(docs.sparkSession).bit_length() + 1
    window = SkewAwareWindow(
        ["bucket"],
        ["draw", "row_key", "copy", "start"],
        f"shiftright(draw, {64 - slice_bits})",
        bounded=True,
    )
    batch_size_expr = f"get({array(batch_sizes)}, bucket)"
    return window.scan(sequences, place=row_number()).selectExpr(
        "row_key.doc_id",
        "copy",
        "start",
        "n_tokens",
        "nullif(bucket, -1) AS bucket",
        f"get({array(boundaries)}, bucket) AS padded_length",
        f"get({array(batch_offsets)}, bucket) + (place - 1) DIV {batch_size_expr} AS batch_id",
        f"int((place - 1) % {batch_size_expr}) AS slot",
        "row_key",
    )


def build_padded_batches(
    plan: DataFrame, docs: DataFrame, token_ids: Column, pad_id: int
) -> DataFrame:
    """Build one row per batch: ``batch_id``, the padded ``input_ids`` and the unpadded ``lengths``."""
    tokens = docs.select(F.expr(ROW_KEY).alias("row_key"), token_ids.alias("ids"))
    joined = join_lookup(
        plan.filter("n_tokens > 0"), tokens.dropDuplicates(["row_key"]), ["row_key"]
    )
    padding = f"array_repeat({pad_id}, padded_length - n_tokens)"
    padded = with_columns(
        joined, ids=f"concat(slice(ids, int(start) + 1, n_tokens), {padding})"
    )
    batches = aggregate(
        padded,
        ["batch_id"],
        slots="sort_array(collect_list(struct(slot, n_tokens, ids)))",
    )
    return batches.selectExpr(
        "batch_id", "slots.ids AS input_ids", "slots.n_tokens AS lengths"
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimise padding for a sorted histogram.

    A bucket's optimal start is monotonic in its end, so each additional bucket is solved by divide
    and conquer, in O(n log n) for n distinct lengths. Ties go to the earlier boundary.
    """
    n = len(lengths)
    prefix_sums = lengths_to_offsets(counts)
    # cost[i] is the minimum padded size of the i shortest lengths using the buckets so far.
    cost = prefix_sums * np.append(0, lengths)
    backpointers = []
    for _ in range(min(buckets, n) - 1):
        next_cost = cost.copy()
        best_start = np.zeros(n + 1, np.int64)
        stack = [(1, n, 0, n - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low > high:
                continue
            end = (low + high) // 2
            candidates = slice(min_start, min(max_start, end - 1) + 1)
            totals = (
                cost[candidates]
                + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
            )
            next_cost[end], best_start[end] = totals.min(), min_start + totals.argmin()
            stack += [
                (low, end - 1, min_start, best_start[end]),
                (end + 1, high, best_start[end], max_start),
            ]
        cost = next_cost
        backpointers.append(best_start)

    ends = [n]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]

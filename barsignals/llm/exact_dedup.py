"""Exact deduplication by hierarchical block ranking, unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID. Adjacent IDs are paired and the pairs ranked in the same way, level by level, until each text
has a single ID. Two texts end with the same level and ID if and only if they are equal. Sort keys
never exceed the block size, regardless of text length.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, with_columns
from barsignals.llm.arrays import (
    split_at_offsets,
    positions_in_segments,
    rebatch_by_size,
    utf8_bytes,
)
from barsignals.llm.rows import ROW_KEY, keep_largest_id
from barsignals.session import checkpoint_and_coalesce, materialize, shuffles_released

_BATCH_BYTES = 8 << 20
# A key ID is the partition ID followed by this many bits for the rank within the partition.
_RANK_BITS = 40


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by their full text, ignoring ASCII case.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalized text; informational only), ``identity`` (valid only within
    this result) and the ``row_key`` required by :func:`~barsignals.llm.rows.filter_kept_documents`.

    Exactly one row per group is kept, even if that row is repeated: the one with the largest ID,
    with nulls ordered lowest. Null text is treated as empty. Other columns are ignored, and empty
    input produces an empty result.
    """
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", "coalesce(text, '') AS text")
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, block_bytes),
        f"""row_key {texts.schema['row_key'].dataType.simpleString()}, place INT, width INT,
            repeats BIGINT, sha256 BINARY, key BINARY""",
    )
    resolved_by_level = []
    with shuffles_released(docs.sparkSession):
        while True:
            block_ids, max_width = _assign_key_ids(blocks)
            identity_expr = (
                f"named_struct('level', {len(resolved_by_level)}, 'name', name)"
            )
            resolved_by_level.append(
                with_columns(block_ids.filter("width = 1"), identity=identity_expr)
            )
            if max_width <= 1:
                break
            blocks = _pair_adjacent_ids(block_ids.filter("width > 1"))
        group_members, _ = checkpoint_and_coalesce(
            aggregate(
                reduce(DataFrame.unionByName, resolved_by_level),
                ["row_key", "identity", "sha256"],
                repeats="sum(repeats)",
            )
        )
    return keep_largest_id(group_members, "identity").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(sha256)) AS text_sha256",
        "identity",
        "row_key",
    )


def _split_into_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into blocks of up to ``size`` bytes, one row per block.

    ``key`` holds the block's bytes, ``place`` its index and ``width`` the text's block count. An
    empty text has one empty block. The first block carries the text's ``repeats`` and ``sha256``.
    """
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        data, offsets = utf8_bytes(pc.ascii_lower(batch["text"]))
        digests = pa.array(
            hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])
        )
        block_counts = np.maximum(-(-np.diff(offsets) // size), 1)
        text_idx = np.repeat(np.arange(len(batch)), block_counts)
        block_idx = positions_in_segments(block_counts)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(text_idx),
                "place": block_idx.astype(np.int32),
                "width": block_counts[text_idx].astype(np.int32),
                "repeats": (block_idx == 0).astype(np.int64),
                "sha256": digests.take(pa.array(text_idx, mask=block_idx > 0)),
                "key": split_at_offsets(
                    data, offsets[text_idx] + block_idx * size
                ).cast(pa.binary()),
            }
        )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level's keys from pairs of adjacent IDs. An unpaired last ID is used alone."""
    return aggregate(
        block_ids,
        [
            "row_key",
            "shiftright(place, 1) AS place",
            "shiftright(width + 1, 1) AS width",
        ],
        repeats="sum(repeats)",
        sha256="max(sha256)",
        key="""binary(concat_ws(' ',
            hex(max(name) FILTER (WHERE place % 2 = 0)),
            hex(max(name) FILTER (WHERE place % 2 = 1))))""",
    )


def _assign_key_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``key`` with an integer ID (``name``), and also return the maximum ``width``.

    Keys are ordered by their hash first, which keeps the sampled range bounds small. Salting
    spreads a hot key over several partitions, so the keys at partition boundaries (about two per
    partition) are compared afterwards and equal keys are mapped to the same ID.
    """
    sorted_blocks = (
        with_columns(
            blocks,
            lead="xxhash64(key)",
            scatter="xxhash64(row_key, place, spark_partition_id())",
        )
        .repartitionByRange("lead", "scatter")
        .drop("scatter")
        .sortWithinPartitions("lead", "key")
    )
    schema = sorted_blocks.withColumnRenamed("lead", "name").schema.toNullable()
    ranked, metrics = checkpoint_and_coalesce(
        sorted_blocks.mapInArrow(_rank_keys, schema), widest="max(width)"
    )
    id_mapping = materialize(
        ranked.filter("key IS NOT NULL")
        .repartition(1)
        .selectExpr("name", "min(name) OVER (PARTITION BY key) AS shared_name")
        .filter("name != shared_name")
    )
    joined = ranked.filter("key IS NULL").join(F.broadcast(id_mapping), "name", "left")
    block_ids = with_columns(joined, name="coalesce(shared_name, name)").drop(
        "key", "shared_name"
    )
    return block_ids, metrics["widest"] or 0


def _rank_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign dense-rank IDs to one partition's sorted keys and set ``key`` to null.

    Also emits boundary rows that retain their key: one per distinct key with the partition's
    first or last hash (``lead``).
    """
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_key = pa.nulls(1, pa.binary())
    boundary_batches = []
    hashes = np.zeros(0, np.int64)
    for batch in batches:
        keys = batch["key"]
        batch_hashes = batch["lead"].to_numpy()
        previous_keys = pa.concat_arrays([last_key.cast(keys.type), keys[:-1]])
        is_new = (
            pc.not_equal(keys, previous_keys)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        ids = last_id + np.cumsum(is_new)
        last_key, last_id = keys[-1:], ids[-1]

        columns = dict(zip(batch.column_names, batch.columns), name=ids)
        del columns["lead"]
        hashes = np.append(hashes, batch_hashes[is_new])
        is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        boundary_batches = [
            pa.concat_batches(
                [*boundary_batches, pa.record_batch(columns).filter(is_new)]
            ).filter(is_boundary)
        ]
        hashes = hashes[is_boundary]
        yield pa.record_batch(columns | {"key": pa.nulls(len(keys), keys.type)})
    yield from boundary_batches

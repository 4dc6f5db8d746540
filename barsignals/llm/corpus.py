"""A corpus that is tokenized once and stored in chunks for repeated n-gram passes.

Words and n-grams are identified by 64-bit hashes, so no global vocabulary is built or broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.arrays import (
    ROW_BYTES,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    rebatch_by_size,
    mix_hashes,
)
from barsignals.llm.packed import pack, store_bucketed, unpack
from barsignals.llm.text import sanitize_utf8
from barsignals.session import SizeThreshold

# Target text size per chunk, rounded up to a document boundary. A task holds one chunk at a time.
CHUNK_BYTES = SizeThreshold("spark.barsignals.llm.chunkBytes", 8 << 20)

# Arbitrary hashes for the sentinel tokens that mark the start and end of each document.
START = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0x13198A2E03707344)


class Chunk:
    """A batch of whole documents in one token array, with START and END around each document."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.number = row["chunk"][0].as_py()
        self.docs = row["docs"].flatten()
        self.n_words = row["n_words"].flatten().to_numpy()
        offsets = lengths_to_offsets(self.n_words + 2)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        (self.codes,) = unpack(row["codes"][0].as_py())

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.n_words + 2)

    def per_doc(self, token_values: np.ndarray) -> np.ndarray:
        """Sum token values per document, including END but excluding START."""
        return np.add.reduceat(token_values, self.starts) - token_values[self.starts]

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram of length ``order`` ending at each token, truncated at START."""
        tokens = self.vocabulary.take(self.codes)
        hashes = tokens.copy()
        for _ in range(order - 1):
            np.add(mix_hashes(hashes[:-1]), tokens[1:], out=hashes[1:])
            hashes[self.starts] = START
        return hashes


@dataclass(frozen=True)
class Corpus:
    """A tokenized corpus. ``chunks`` has one row per :class:`Chunk`, bucketed by chunk ID."""

    chunks: DataFrame
    buckets: int
    n_docs: int
    n_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, metadata_expr: str, fold_unicode: bool = False
    ) -> "Corpus":
        """Tokenize each full ``text`` on ASCII whitespace, keeping the ``metadata_expr`` struct.

        ASCII letters are always lowercased; ``fold_unicode`` lowercases all other letters too.
        """
        spark = docs.sparkSession
        texts = docs.selectExpr(
            f"{metadata_expr} AS doc", f"{sanitize_utf8('text')} AS text"
        )
        # Sort so that a retried task produces the same chunks regardless of input row order.
        chunks = texts.sortWithinPartitions(F.xxhash64("doc"), "text").mapInArrow(
            partial(
                _split_into_chunks,
                chunk_bytes=CHUNK_BYTES.of(spark),
                fold_unicode=fold_unicode,
            ),
            f"""chunk BIGINT, docs ARRAY<{texts.schema['doc'].dataType.simpleString()}>,
                n_words ARRAY<BIGINT>, n_tokens BIGINT, vocabulary BINARY, codes BINARY""",
        )
        n_buckets = _choose_bucket_count(docs)
        bucketed = store_bucketed(
            [chunks.repartition(n_buckets, "chunk")], "chunk", n_buckets
        )
        n_docs, n_tokens = bucketed.selectExpr(
            "sum(size(n_words))", "sum(n_tokens)"
        ).first()
        return cls(bucketed, n_buckets, n_docs or 0, n_tokens or 0)

    def map(
        self, func: Callable[[Chunk], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers are reused, so release memory that Arrow retained from earlier tokenization.
            pa.default_memory_pool().release_unused()
            for batch in batches:
                for i in range(len(batch)):
                    yield from func(Chunk(batch.slice(i, 1)))

        return self.chunks.mapInArrow(map_partition, schema)

    def beside(self, *tables: DataFrame) -> "Corpus":
        """Return the corpus left-joined with tables that have at most one row per chunk."""
        chunks = self.chunks
        for table in tables:
            chunks = chunks.join(table.hint("merge"), "chunk", "left")
        return replace(self, chunks=chunks)


def _choose_bucket_count(docs: DataFrame) -> int:
    """Return the larger of the shuffle partition and input file counts, capped at ``maxBuckets``.

    Every later pass runs one task per bucket, so the parallelism for a large corpus must not be
    limited by a session configured for a small one.
    """
    conf = docs.sparkSession.conf
    target_buckets = max(
        int(conf.get("spark.sql.shuffle.partitions")), len(docs.inputFiles())
    )
    return min(target_buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], *, chunk_bytes: int, fold_unicode: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tokenized chunk. Documents are numbered consecutively from the chunk ID."""
    chunk_id = TaskContext.get().partitionId() << 36
    for batch in rebatch_by_size(batches, max(chunk_bytes, ROW_BYTES)):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        doc_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        encoded = tokens.values.dictionary_encode()
        words = (
            pc.utf8_lower(encoded.dictionary) if fold_unicode else encoded.dictionary
        )
        vocabulary = np.append(hash_strings(words), [START, END])
        sentinels = np.tile([len(words), len(words) + 1], len(batch))
        codes = np.insert(
            encoded.indices.to_numpy()[is_word],
            np.repeat(doc_offsets, 2)[1:-1],
            sentinels,
        )

        # Assign the smallest codes to the most frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        code_mapping = np.empty(len(vocabulary), np.int32)
        code_mapping[frequency_order] = np.arange(len(vocabulary))
        yield pa.record_batch(
            {
                "chunk": [chunk_id],
                "docs": to_list_array(batch["doc"], [len(batch)]),
                "n_words": to_list_array(np.diff(doc_offsets), [len(batch)]),
                "n_tokens": [len(codes)],
                "vocabulary": [vocabulary[frequency_order].tobytes()],
                "codes": [pack(code_mapping.take(codes))],
            }
        )
        chunk_id += len(batch)

"""Token counts and ids from a byte-pair encoding (BPE) vocabulary in tiktoken's rank format."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.arrays import (
    split_at_offsets,
    to_list_array,
    lengths_to_offsets,
    rebatch_by_size,
    utf8_bytes,
)
from barsignals.llm.text import sanitize_utf8

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies apply before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic, so longer runs without a space are encoded in chunks of this length.
_MAX_RUN = 10_000
_BATCH_BYTES = 16 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the vocabulary at ``path``, defaulting to the multilingual one in TOKENIZER_DIR."""
    vocab_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """Builds token count and id columns. Null is treated as empty; there are no special tokens.

    The vocabulary is broadcast to the executors, so its file only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._ranks = spark.sparkContext.broadcast(read_ranks(path))

    def count(self, text: str) -> Column:
        return self._column(text, _count_tokens, "BIGINT")

    def ids(self, text: str) -> Column:
        return self._column(text, _token_ids, "ARRAY<INT>")

    def _column(self, text: str, convert: Callable, data_type: str) -> Column:
        ranks = self._ranks

        @F.arrow_udf(data_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            for texts in batches:
                sub_batches = rebatch_by_size(
                    [pa.record_batch({"text": texts})], _BATCH_BYTES
                )
                yield pa.concat_arrays(
                    [
                        convert(*_encode(batch["text"], encoding))
                        for batch in sub_batches
                    ]
                )

        return tokenize(F.expr(sanitize_utf8(text)))


def _encode(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> tuple[Iterator[list[int]], np.ndarray, np.ndarray]:
    """Return the tokens of each distinct word, the sequence of word indices, and the text offsets.

    A space adjacent to a visible ASCII character always starts a new token. Texts can therefore be
    split there, and each distinct word is encoded only once.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    words = split_at_offsets(data, starts).dictionary_encode()

    def encode_word(word: str) -> list[int]:
        if len(word) <= _MAX_RUN:
            return encoding.encode_ordinary(word)
        chunks = (
            word[start : start + _MAX_RUN] for start in range(0, len(word), _MAX_RUN)
        )
        return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]

    distinct_words = words.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    return (
        map(encode_word, distinct_words),
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def _count_tokens(
    encoded: Iterator[list[int]], words: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    token_counts = np.fromiter(map(len, encoded), np.int32)
    return pa.array(np.diff(lengths_to_offsets(token_counts[words])[offsets]))


def _token_ids(
    encoded: Iterator[list[int]], words: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    word_tokens = pa.array(list(encoded), pa.list_(pa.int32())).take(words)
    return to_list_array(
        word_tokens.flatten(), np.diff(word_tokens.offsets.to_numpy()[offsets])
    )

"""Find repeated passages in a host's pages using a suffix array over their tokens."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsignals.llm.arrays import (
    distinct,
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    positions_in_segments,
    mix_hashes,
)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens, and the rank of each suffix.

    Suffixes have equal ranks if and only if their first ``depth`` tokens match, and ties keep text
    order. Uses prefix doubling. Tokens must be non-negative.
    """
    rank, sorted_depth = tokens.astype(np.int64), 1
    while sorted_depth < min(depth, len(tokens)):
        step = min(sorted_depth, depth - sorted_depth)
        rank_pairs = rank << 32
        rank_pairs[:-step] += rank[step:] + 1
        rank = distinct(rank_pairs)[1].astype(np.int64)
        sorted_depth = sorted_depth + step
    return np.sort(rank << 32 | np.arange(len(rank))) & 0xFFFFFFFF, rank


@dataclass(frozen=True)
class TokenStream:
    """The words from every block of every page, concatenated into one token sequence.

    A passage is ``length`` consecutive tokens within a block. Shorter blocks are padded with token
    0, so each forms exactly one passage.
    """

    length: int
    tokens: np.ndarray
    token_hashes: np.ndarray
    block_offsets: np.ndarray
    passage_starts: np.ndarray
    page_of_token: np.ndarray

    @classmethod
    def of(cls, pages: pa.ListArray, length: int) -> "TokenStream":
        """Build a stream from each page's blocks, whose words are separated by single spaces."""
        blocks = pc.split_pattern(pages.flatten(), " ")
        words = blocks.flatten().dictionary_encode()
        n_words = blocks.value_lengths().to_numpy()
        padded_lengths = np.maximum(n_words, length)
        offsets = lengths_to_offsets(padded_lengths)
        tokens = np.zeros(offsets[-1], np.int32)
        positions = np.repeat(offsets[:-1], n_words) + positions_in_segments(n_words)
        tokens[positions] = words.indices.to_numpy() + 1
        n_passages = padded_lengths - length + 1
        page_of_block = np.repeat(
            np.arange(len(pages)), pages.value_lengths().to_numpy()
        )
        return cls(
            length,
            tokens,
            np.insert(hash_strings(words.dictionary), 0, 0),
            offsets,
            np.repeat(offsets[:-1], n_passages) + positions_in_segments(n_passages),
            np.repeat(page_of_block, padded_lengths),
        )

    def repeats(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a start offset and page count for each passage on at least ``min_pages`` pages.

        Any longer repeated substring is covered exactly by these passages.
        """
        suffixes, rank = build_suffix_array(self.tokens, self.length)
        is_passage_start = np.zeros(len(self.tokens), bool)
        is_passage_start[self.passage_starts] = True
        suffixes = suffixes[is_passage_start[suffixes]]
        is_interval_start = is_run_start(rank[suffixes])
        is_new_page = is_interval_start | is_run_start(self.page_of_token[suffixes])
        n_pages = np.bincount(np.cumsum(is_interval_start)[is_new_page] - 1)
        return (
            suffixes[is_interval_start][n_pages >= min_pages],
            n_pages[n_pages >= min_pages],
        )

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        """Hash the passages at ``starts`` so they can be matched across streams."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.length):
            hashes = (
                mix_hashes(hashes) + self.token_hashes[self.tokens[starts + offset]]
            )
        return hashes.view(np.int64)

    def cover(self, passage_values: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum value among the passages that contain it."""
        start_values = np.zeros(len(self.tokens), passage_values.dtype)
        start_values[self.passage_starts] = passage_values
        max_values = start_values.copy()
        for offset in range(1, self.length):
            np.maximum(
                max_values[offset:], start_values[:-offset], out=max_values[offset:]
            )
        return max_values

"""TF-IDF vectors of word shingles, with weighted MinHash LSH band keys.

A shingle that occurs in only one document can never match, so each document's unique shingles are
merged into a single element with their total weight. This preserves similarities and keeps most
vectors small. A document with too much unique weight to reach the threshold needs no vector.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.llm.arrays import distinct, is_run_start, to_list_array
from barsignals.llm.corpus import Chunk, Corpus
from barsignals.llm.key_table import Answers, Columns, KeyTable
from barsignals.llm.rows import ROW_KEY
from barsignals.llm.weighted_minhash import WeightedMinHashSampler
from barsignals.session import materialize

_SMOOTHING_DOCS = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 1 in 20,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5

    @property
    def least(self) -> float:
        """The threshold minus a rounding tolerance, so pairs exactly at the threshold match."""
        return self.threshold * (1 - 1e-9)


def inverse_document_frequency(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    """Return smoothed ``log(N / df)``, scaled from 1 (in every document) to 2 (in only one).

    Shingles shared by near duplicates are inherently more frequent than those that differ, so
    plain IDF lowers their similarity. Smoothing stops a few duplicates from making a text look
    common, and scaling gives even the most duplicated text a nonzero weight.
    """
    smoothed = np.log((n_docs + _SMOOTHING_DOCS) / (doc_freq + _SMOOTHING_DOCS))
    return 1 + smoothed / math.log(
        (max(n_docs, 2) + _SMOOTHING_DOCS) / (1 + _SMOOTHING_DOCS)
    )


def build_shingle_vectors(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute and materialize one shingle vector per row of ``docs``.

    Each row has the ``row_key``, a unique ``number`` and a ``fingerprint`` of the words. The vector
    holds the ``shingles`` shared with other documents, their ``weights``, and the ``total`` weight
    including unique shingles. ``rarity`` is the mean IDF. ``shingles``, ``weights`` and ``bands``
    are empty for a document that cannot be similar to any other.
    """
    corpus = Corpus.of(docs, ROW_KEY, fold_unicode=True)
    size = similarity.shingle_words
    shared_shingles = KeyTable.gather(
        corpus,
        partial(_document_frequencies, size),
        finish=lambda keys, n: (keys[n > 1], n[n > 1]),
    )
    frequencies = shared_shingles.look_up(
        corpus, partial(_distinct_shingles, size), "frequencies"
    )
    vectors = corpus.beside(frequencies).map(
        partial(_vectorize_chunk, similarity, corpus.n_docs),
        f"""row_key {corpus.chunks.schema['docs'].dataType.elementType.simpleString()},
            number BIGINT, fingerprint BINARY, total DOUBLE, rarity DOUBLE,
            shingles ARRAY<BIGINT>, weights ARRAY<FLOAT>, n_shingles BIGINT, bands ARRAY<BIGINT>""",
    )
    return materialize(vectors)


def _extract_shingles(size: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles and their document indices. A short or empty text yields one shingle."""
    is_shingle_end = np.ones(len(chunk.codes), bool)
    for offset in range(size):
        is_shingle_end[np.minimum(chunk.starts + offset, chunk.ends)] = False
    is_shingle_end[chunk.ends] = False
    is_shingle_end[chunk.ends - 1] = True
    doc_idx = chunk.per_token(np.arange(len(chunk.starts)))
    return chunk.ngrams(size)[is_shingle_end], doc_idx[is_shingle_end]


def _distinct_shingles(size: int, chunk: Chunk) -> np.ndarray:
    keys = np.sort(_extract_shingles(size, chunk)[0])
    return keys[is_run_start(keys)]


def _term_counts(size: int, chunk: Chunk) -> tuple[np.ndarray, ...]:
    """Return distinct shingles, then document indices, shingle indices and counts by document."""
    shingles, doc_idx = _extract_shingles(size, chunk)
    keys, shingle_idx = distinct(shingles)
    pairs, counts = np.unique(doc_idx << 32 | shingle_idx, return_counts=True)
    return keys, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _document_frequencies(size: int, chunk: Chunk) -> Columns:
    keys, _, shingle_idx, _ = _term_counts(size, chunk)
    return keys, np.bincount(shingle_idx)


def _vectorize_chunk(
    similarity: SimilarityConfig, n_docs: int, chunk: Chunk
) -> Iterator[pa.RecordBatch]:
    keys, doc_idx, shingle_idx, counts = _term_counts(similarity.shingle_words, chunk)
    doc_freq = np.maximum(Answers.of(chunk, "frequencies").value, 1)[shingle_idx]
    weights = (counts * inverse_document_frequency(doc_freq, n_docs)).astype(np.float32)
    total_weight = np.bincount(doc_idx, weights)
    is_candidate = (
        np.bincount(doc_idx, weights * (doc_freq > 1))
        >= similarity.least * total_weight
    )

    in_vector = (doc_freq > 1) & is_candidate[doc_idx]
    n_shingles = np.bincount(doc_idx[in_vector], minlength=len(total_weight))
    shingles = to_list_array(keys[shingle_idx[in_vector]].view(np.int64), n_shingles)
    vector_weights = to_list_array(weights[in_vector], n_shingles)
    unique_weight = np.bincount(doc_idx, weights * (doc_freq == 1))
    texts = np.split(chunk.ngrams(1), chunk.starts[1:])
    fingerprints = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]

    sampler = WeightedMinHashSampler(similarity.bands, similarity.rows)
    bands = np.zeros((is_candidate.sum(), similarity.bands), np.int64)
    band_cache = {}
    for row, candidate_idx in enumerate(np.flatnonzero(is_candidate)):
        fingerprint = fingerprints[candidate_idx]
        if fingerprint not in band_cache:
            unique_element = np.frombuffer(fingerprint, np.int64, 1)
            elements = np.append(shingles[candidate_idx].values, unique_element).view(
                np.uint64
            )
            element_weights = np.append(
                vector_weights[candidate_idx].values, unique_weight[candidate_idx]
            )
            band_cache[fingerprint] = sampler.band_keys(
                elements[element_weights > 0], element_weights[element_weights > 0]
            )
        bands[row] = band_cache[fingerprint]

    yield pa.record_batch(
        {
            "row_key": chunk.docs,
            "number": chunk.number + np.arange(len(total_weight)),
            "fingerprint": fingerprints,
            "total": total_weight,
            "rarity": total_weight / np.bincount(doc_idx, counts),
            "shingles": shingles,
            "weights": vector_weights,
            "n_shingles": n_shingles,
            "bands": to_list_array(bands.ravel(), is_candidate * similarity.bands),
        }
    )

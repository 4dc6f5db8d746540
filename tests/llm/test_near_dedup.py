import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barsignals.llm import queries
from barsignals.llm.components import connected_components
from barsignals.llm.corpus import CHUNK_BYTES
from barsignals.llm.near_dedup import TILE_TEXTS, find_near_duplicates
from barsignals.llm.tables import read_documents
from barsignals.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpora import documents, create_df, make_edge_case_rows, generate_text


def brute_force_dedup_results(rows):
    """Count (doc ID, kept ID, group size, kept) tuples using all-pairs weighted Jaccard."""
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_counts = [
        Counter(tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1)))
        for w in tokenized
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    smoothed_n_docs = len(rows) + 100
    idf = {
        shingle: 1 + math.log(smoothed_n_docs / (n + 100), smoothed_n_docs / 101)
        for shingle, n in doc_freq.items()
    }
    vectors = [
        {shingle: n * idf[shingle] for shingle, n in counts.items()}
        for counts in shingle_counts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    group_ids = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection >= 0.8 * (totals[i] + totals[j] - intersection):
            group_ids[group_ids == group_ids[j]] = group_ids[i]
    results = Counter()
    for group_id in set(group_ids):
        ids = [rows[pos][0] for pos in np.flatnonzero(group_ids == group_id)]
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), pos == 0) for pos, doc_id in enumerate(ids)
        )
    return results


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.fixture
def tiled(cramped):
    """Yield a session configured so a near-duplicate group spans many chunks and tiles."""
    cramped.conf.set(TILE_TEXTS.setting, "20")
    cramped.conf.set(CHUNK_BYTES.setting, "30000")
    yield cramped
    cramped.conf.unset(TILE_TEXTS.setting)
    cramped.conf.unset(CHUNK_BYTES.setting)


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=100, rows=5)
    collision_rates, similarities = [], []
    for _ in range(40):
        elements = rng.integers(2**64, size=size, dtype=np.uint64)
        a = rng.uniform(1, 9, size)
        b = a * rng.uniform(0.5, 2, size)
        collisions = sampler.samples(elements, a) == sampler.samples(
            elements[1:], b[1:]
        )
        collision_rates.append(collisions.mean())
        similarities.append(
            np.minimum(a, b)[1:].sum() / (a[0] + np.maximum(a, b)[1:].sum())
        )
    errors = np.subtract(collision_rates, similarities)
    # With 500 independent samples, the standard error is at most 0.023.
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.03


def test_connected_components_of_shuffled_chain_and_star_graph(cramped):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    roots = connected_components(
        create_df(cramped, edges, "a BIGINT, b BIGINT")
    ).collect()
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert sorted(roots) == expected


def test_dedup_matches_brute_force_on_skewed_group_chain_and_edge_cases(tiled):
    rng = random.Random(1)
    original = generate_text(1, 150)
    edit_chain = [generate_text(2, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [apply_random_edits(original, rng.randrange(7), rng) for _ in range(200)]
    texts += [
        *edit_chain,
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 40)}"
            for seed in range(10, 40)
        ),
    ]
    texts += [
        "Éa b",
        "éa\n B",
        "éa b c",
        "a b c d e " * 9,
        "a b c d e " * 10,
        "a b c d e " * 20,
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-1, apply_random_edits(make_edge_case_rows()[3][1], 300, rng)),
    ]
    results = find_near_duplicates(documents(tiled, rows)).collect()
    assert Counter(row[:4] for row in results) == brute_force_dedup_results(rows)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_dedup_matches_brute_force_on_sample_data(standard, small_tables):
    rows = read_documents(standard, small_tables).select("doc_id", "text").collect()
    results = Counter(
        map(tuple, queries.near_duplicates(standard, small_tables).collect())
    )
    assert results == brute_force_dedup_results(rows)
    assert any(size > 1 for _, _, size, _ in results)

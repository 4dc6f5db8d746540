"""Find near duplicates with weighted MinHash, verified by exact weighted Jaccard similarity.

Texts that match in an LSH band are candidates. Duplicate groups are the connected components of
the candidate pairs that meet the threshold. Buckets are not capped and pairs are not materialized:

1. Exact duplicates collapse into one node, and overlapping buckets merge into candidate groups, so
   that a vector is shuffled about once instead of once per band.
2. Each candidate group is split into tiles, which share a few hub nodes. A task verifies a tile's
   candidates, skips those already connected, and returns only the edges that merge components.
3. In a candidate group with several tiles, nodes still outside the largest component are checked
   against all tiles. Every candidate pair is therefore either verified or known to be connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, with_columns
from barsignals.llm.arrays import lengths_to_offsets, positions_in_segments
from barsignals.llm.components import connected_components
from barsignals.llm.rows import keep_largest_id
from barsignals.llm.shingle_vectors import SimilarityConfig, build_shingle_vectors
from barsignals.operators.joins import Lookup, join_lookup
from barsignals.session import (
    SizeThreshold,
    get_target_parallelism,
    checkpoint_and_coalesce,
    shuffles_released,
)

# Candidate groups with more texts than this are split into tiles. A long text counts as several.
TILE_TEXTS = SizeThreshold("spark.barsignals.llm.tileTexts", 256)
_SHINGLES_PER_TEXT = 4096
# A tile has about one hub for this many texts.
_MAX_TEXTS_PER_HUB = 16
_ASSIGNMENTS_PER_ROW = 1024


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by the TF-IDF weighted shingles of their full texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group identifier), ``group_size``,
    ``kept`` and the ``row_key`` required by :func:`~barsignals.llm.rows.filter_kept_documents`.
    Exactly one row per group is kept: the one with the largest id, with nulls ordered lowest. If
    that row is duplicated, only one copy is kept.

    Matching ignores case and the type of whitespace. A text shorter than a shingle only matches
    texts with the same words, so null, empty and blank texts form one group. Other columns are
    ignored, and empty input returns no rows.
    """
    with shuffles_released(docs.sparkSession):
        vectors = build_shingle_vectors(docs, similarity)
        texts, _ = checkpoint_and_coalesce(
            aggregate(
                vectors.filter("n_shingles > 0"),
                ["fingerprint"],
                node="min(number)",
                copies="count(*)",
                rarity="min(rarity)",
                bulk=f"1 + max(n_shingles) DIV {_SHINGLES_PER_TEXT}",
                bands="first(bands)",
            )
        )
        roots = _find_verified_roots(
            _build_candidate_groups(texts), vectors, similarity
        )
        grouped = with_columns(roots.join(texts, "left"), root="coalesce(root, node)")
        rows = join_lookup(
            vectors.select("row_key", "number", "fingerprint"),
            grouped.select("fingerprint", "root", "copies"),
            ["fingerprint"],
            "left",
            load="copies",
        )
        members, _ = checkpoint_and_coalesce(
            aggregate(
                rows, ["row_key", "coalesce(root, number) AS root"], repeats="count(*)"
            )
        )
    results = keep_largest_id(members, "root")
    return results.select("doc_id", "keep_id", "group_size", "kept", "row_key")


def _build_candidate_groups(texts: DataFrame) -> DataFrame:
    """Map each ``node`` to its candidate groups (``hood``). All members of a bucket share a group.

    A bucket's centre is its text with the lowest rarity. The bucket's group is identified by the
    lowest-rarity text that shares any bucket with that centre.
    """
    rank = "struct(rarity, node)"
    members = texts.selectExpr(
        "node", "bulk", f"{rank} AS rank", "explode(bands) AS bucket"
    )
    buckets = aggregate(
        members, ["bucket"], centre="min(rank)", size="count(*)"
    ).filter("size > 1")
    with_centres = join_lookup(members, buckets, ["bucket"], load="size").select(
        "node", "bulk", "centre"
    )
    with_centres, _ = checkpoint_and_coalesce(with_centres.distinct())
    group_ids = aggregate(
        with_centres, ["node AS centre_node"], hood="min(centre).node"
    )
    with_groups = join_lookup(
        with_columns(with_centres, centre_node="centre.node"),
        group_ids,
        ["centre_node"],
    )
    return checkpoint_and_coalesce(
        with_groups.select("hood", "node", "bulk").distinct()
    )[0]


def _find_verified_roots(
    members: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> Lookup:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    tile_size = TILE_TEXTS.of(members.sparkSession)
    sizes, metrics = checkpoint_and_coalesce(
        aggregate(
            members, ["hood"], size="sum(bulk)", tiles=f"ceil(sum(bulk) / {tile_size})"
        ),
        most_tiles="coalesce(max(tiles), 0)",
    )
    with_sizes = Lookup(sizes, ["hood"], metrics["bytes"], load="size").join(members)
    members = with_columns(with_sizes, home="pmod(xxhash64(node), tiles)")
    is_hub = f"node = hood OR pmod(xxhash64(1, node), tiles * {_MAX_TEXTS_PER_HUB}) = 0"
    assignments = members.selectExpr(
        "hood",
        f"explode(IF({is_hub}, sequence(0L, tiles - 1), array(home))) AS tile",
        "node",
        "node AS label",
        "true AS is_probe",
        "true AS is_target",
    )
    roots = Lookup.of(
        connected_components(_verify_candidates(assignments, vectors, similarity)),
        ["node"],
    )
    if metrics["most_tiles"] <= 1:
        return roots

    tiled = with_columns(
        roots.join(members.filter("tiles > 1"), "left"), label="nvl(root, node)"
    )
    tiled, _ = checkpoint_and_coalesce(tiled)
    edges = _verify_candidates(
        _assign_probes_to_tiles(tiled, tile_size), vectors, similarity
    )
    return Lookup.of(connected_components(edges.union(roots.table)), ["node"])


def _assign_probes_to_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Pair each batch (``party``) of texts outside a group's largest component with every tile."""
    components = aggregate(members, ["hood", "label"], bulk="sum(bulk)")
    group_stats = aggregate(
        components,
        ["hood"],
        largest="max(struct(bulk, label)).label",
        parties=f"ceil((sum(bulk) - max(bulk)) / {tile_size})",
        load="sum(bulk)",
    )
    members = join_lookup(
        members, group_stats.filter("parties > 0"), ["hood"], load="load"
    )
    targets = with_columns(
        members,
        party="explode(sequence(0L, parties - 1))",
        visited="home",
        is_probe="false",
    )
    probes = with_columns(
        members.filter("label != largest"),
        party="pmod(xxhash64(2, node), parties)",
        visited="explode(sequence(0L, tiles - 1))",
        is_probe="true",
    )
    return targets.unionByName(probes).selectExpr(
        "hood",
        "party * tiles + visited AS tile",
        "node",
        "label",
        "is_probe",
        "NOT is_probe AS is_target",
    )


def _verify_candidates(
    assignments: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join vectors to their tile assignments and return edges between the labels of similar texts."""
    node_assignments = aggregate(
        assignments,
        ["node", f"tile DIV {_ASSIGNMENTS_PER_ROW} AS part"],
        seats="collect_list(struct(hood, tile, label, is_probe, is_target))",
    )
    node_vectors = vectors.selectExpr(
        "number AS node", "bands", "shingles", "weights", "total"
    )
    joined = join_lookup(
        node_vectors.filter("size(bands) > 0"), node_assignments, ["node"], load="1"
    )
    tiles = joined.selectExpr("inline(seats)", "bands", "shingles", "weights", "total")
    return (
        tiles.repartition(
            get_target_parallelism(assignments.sparkSession), "hood", "tile"
        )
        .groupBy("hood", "tile")
        .applyInArrow(
            lambda tile: _find_edges_in_tile(tile, similarity), "a BIGINT, b BIGINT"
        )
    )


def _find_edges_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe with the targets that share a band with it but have a different label."""
    lengths = tile["shingles"].combine_chunks().value_lengths().to_numpy()
    shingles, weights, bands = (
        tile[name].combine_chunks().flatten()
        for name in ("shingles", "weights", "bands")
    )
    codes = shingles.dictionary_encode().indices.to_numpy()
    weights = weights.to_numpy().astype(float)
    bands = bands.to_numpy().reshape(len(tile), -1)
    offsets = lengths_to_offsets(lengths)
    totals = tile["total"].to_numpy()
    shared_totals = np.add.reduceat(weights, offsets[:-1])
    labels = tile["label"].to_numpy().copy()
    is_pending = tile["is_target"].to_numpy().copy()

    def filter_by_similarity(
        probe: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap >= similarity.least * (totals[probe] + totals[candidates] - overlap)
        ]

    probe_weights = np.zeros(len(codes))
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        candidates = filter_by_similarity(
            probe,
            candidates,
            np.minimum(shared_totals[candidates], shared_totals[probe]),
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        positions = np.repeat(
            offsets[candidates], lengths[candidates]
        ) + positions_in_segments(lengths[candidates])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(probe_weights[codes[positions]], weights[positions])
        probe_weights[codes[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths[candidates])[:-1]
        )
        matched_labels = labels[
            np.append(filter_by_similarity(probe, candidates, overlap), probe)
        ]
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels.min()

    # The edges form stars around the minimum labels, so connected components converges quickly.
    initial_labels = tile["label"].to_numpy()
    return pa.table(
        {
            "a": initial_labels[initial_labels != labels],
            "b": labels[initial_labels != labels],
        }
    )

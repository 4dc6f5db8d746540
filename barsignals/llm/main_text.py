"""Extract the main text of web pages by removing passages repeated across a host.

A host's pages are partitioned into shards of bounded size, and a suffix array over each shard's
token stream counts the pages containing each passage. Spark sums the counts per host, and each
shard receives only the repeated passages it contains. The counts are therefore host-wide
regardless of sharding, and no task's passage list grows with the size of the host.

Repetition alone cannot distinguish a duplicated article from a template, or a comment from an
article. The markup is therefore also used to identify boilerplate and to locate the article, from
which only passages found on most of the host's pages are removed. Most passages occur only in
articles and are too rare for that, so their total count cannot affect any page. A Bloom filter of
all the other passages keeps them out of the shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from barsignals.functions.sql import aggregate, double, with_columns
from barsignals.llm.arrays import search_sorted, lengths_to_offsets, rebatch_by_size
from barsignals.llm.bloom import BlockedBloomFilter
from barsignals.llm.html_blocks import FURNITURE, MAIN, PLAIN, Block, page_blocks
from barsignals.llm.suffix_array import TokenStream
from barsignals.llm.text import sanitize_utf8
from barsignals.llm.urls import extract_host
from barsignals.operators.joins import join_lookup
from barsignals.session import (
    get_target_parallelism,
    checkpoint_with_metrics,
    shuffles_released,
)

_UNIQUE, _REPEATED, _TEMPLATE = range(3)
# Word weights by repetition level, used to locate the article when the markup does not declare one.
_ZONE_WEIGHTS = np.array([1.0, 0.5, 0.0])

_SHARD_KEY = ["host", "shard"]
_PASSAGE_KEY = "xxhash64(host, passage)"
_PARSED_SCHEMA = """page_id BIGINT, url STRING, host BIGINT, scatter BIGINT,
    blocks ARRAY<STRING>, zones ARRAY<TINYINT>, containers ARRAY<INT>, depths ARRAY<INT>"""
_BATCH_BYTES = 4 << 20
_FILTER_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate detection thresholds and per-task shard sizes.

    A passage is ``min_words`` words, or a whole block if shorter. It is repeated if it occurs on at
    least ``min_pages`` pages of its host, regardless of host size. It is part of the template, and
    is removed even inside an article, if it occurs on at least ``template_pages`` pages and
    ``template_share`` of the host's pages. Shard sizes do not affect the result.
    """

    min_words: int = 8
    min_pages: int = 2
    template_pages: int = 5
    template_share: float = 0.6
    shard_pages: int = 256
    shard_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the whole page's main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined with newlines. ``n_repeated_blocks`` counts the blocks removed or shortened
    due to repetition, and ``n_marked_blocks`` the others excluded by the markup. Null or empty HTML
    yields an empty text. Pages without a host are treated as one host. Duplicate rows are kept and
    count as separate pages. Other columns are ignored, and empty input returns no rows.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        f"xxhash64({extract_host('url')}) AS host",
        "xxhash64(page_id, url, spark_partition_id()) AS scatter",
        f"{sanitize_utf8('html')} AS text",
    )
    parsed = pages.mapInArrow(_parse_pages, _PARSED_SCHEMA)
    with_host_stats = join_lookup(
        parsed, _compute_host_stats(pages, config), ["host"], load="host_pages"
    )
    shards = (
        with_columns(with_host_stats, shard="pmod(scatter, shards)")
        .drop("scatter", "host_pages")
        .repartition(get_target_parallelism(pages.sparkSession), *_SHARD_KEY)
        .groupBy(*_SHARD_KEY)
    )
    min_words = config.min_words
    shard_counts = shards.applyInArrow(
        lambda shard: _count_passage_pages(shard, config),
        "host BIGINT, shard BIGINT, passage BIGINT, pages BIGINT",
    )
    relevant = (
        _build_relevance_filter(shards, min_words)
        .probe(shard_counts, _PASSAGE_KEY)
        .filter("possible_hit")
    )
    # Even a passage that occurs on every page has only one row per shard here.
    totals = relevant.selectExpr(
        *_SHARD_KEY, "passage", "sum(pages) OVER (PARTITION BY host, passage) AS pages"
    )
    repeated = totals.filter(f"pages >= {config.min_pages}").groupBy(*_SHARD_KEY)
    return shards.cogroup(repeated).applyInArrow(
        lambda shard, passages: _extract_shard_text(shard, passages, min_words),
        "page_id BIGINT, url STRING, text STRING, n_repeated_blocks BIGINT, n_marked_blocks BIGINT",
    )


def _compute_host_stats(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Compute each host's page count, shard count and page threshold for template passages."""
    shards_by_pages = f"count(*) DIV {config.shard_pages}"
    shards_by_bytes = f"ceil(sum(octet_length(text)) / {config.shard_bytes})"
    pages_by_share = f"ceil({double(config.template_share)} * count(*))"
    return aggregate(
        pages,
        ["host"],
        host_pages="count(*)",
        shards=f"greatest(1, {shards_by_pages}, {shards_by_bytes})",
        template_pages=f"greatest({config.template_pages}, {pages_by_share})",
    )


def _build_relevance_filter(shards: GroupedData, min_words: int) -> BlockedBloomFilter:
    """Build a Bloom filter of all passages whose count can affect a page.

    False positives only increase the shuffle size.
    """
    relevant = shards.applyInArrow(
        lambda shard: _select_relevant_passages(shard, min_words),
        "host BIGINT, shard BIGINT, passage BIGINT",
    )
    with shuffles_released(relevant.sparkSession):
        keys, metrics = checkpoint_with_metrics(
            relevant.drop("shard").distinct(), keys="count(*)"
        )
        return BlockedBloomFilter.of(
            keys, _PASSAGE_KEY, metrics["keys"], _FILTER_BITS_PER_KEY
        )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    field_types = dict(
        blocks=pa.string(), zones=pa.int8(), containers=pa.int32(), depths=pa.int32()
    )
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        pages = list(map(page_blocks, batch["text"].to_pylist()))
        batch = batch.drop_columns("text")
        for field_index, (name, dtype) in enumerate(field_types.items()):
            values = [[block[field_index] for block in page] for page in pages]
            batch = batch.append_column(name, pa.array(values, pa.list_(dtype)))
        yield batch


def _to_passage_table(shard: pa.Table, passages: np.ndarray) -> pa.Table:
    keys = shard.select(_SHARD_KEY).take(np.zeros(len(passages), np.int64))
    return keys.append_column("passage", [passages])


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _select_relevant_passages(shard: pa.Table, min_words: int) -> pa.Table:
    """Select all passages outside declared articles, plus those that may be part of the template."""
    stream = TokenStream.of(shard["blocks"].combine_chunks(), min_words)
    zones = _flatten_column(shard, "zones")
    page_of_block = stream.page_of_token[stream.block_offsets[:-1]]
    article_zone = np.full(len(shard), MAIN, zones.dtype)
    np.maximum.at(article_zone, page_of_block, zones)
    is_outside = np.repeat(
        zones != article_zone[page_of_block], np.diff(stream.block_offsets)
    )
    outside_starts = stream.passage_starts[is_outside[stream.passage_starts]]
    # A total can reach the template threshold only if some shard counts at least threshold / shards.
    shard_threshold = math.ceil(
        shard["template_pages"][0].as_py() / shard["shards"][0].as_py()
    )
    frequent_starts, _ = stream.repeats(shard_threshold)
    return _to_passage_table(
        shard,
        np.unique(
            stream.fingerprints(np.concatenate([outside_starts, frequent_starts]))
        ),
    )


def _count_passage_pages(shard: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Count pages per passage. Unique passages can be pruned only if the host has a single shard."""
    stream = TokenStream.of(shard["blocks"].combine_chunks(), config.min_words)
    starts, page_counts = stream.repeats(
        config.min_pages if shard["shards"][0].as_py() == 1 else 1
    )
    return _to_passage_table(shard, stream.fingerprints(starts)).append_column(
        "pages", [page_counts]
    )


def _extract_shard_text(
    shard: pa.Table, repeated: pa.Table, min_words: int
) -> pa.Table:
    pages = shard["blocks"].combine_chunks()
    stream = TokenStream.of(pages, min_words)
    passage_levels = np.full(len(stream.passage_starts), _UNIQUE, np.uint8)
    if len(shard) and len(repeated):
        repeated = repeated.sort_by("passage")
        indices, found = search_sorted(
            repeated["passage"].to_numpy(), stream.fingerprints(stream.passage_starts)
        )
        in_template = repeated["pages"].to_numpy() >= shard["template_pages"][0].as_py()
        passage_levels[found] = np.where(in_template, _TEMPLATE, _REPEATED)[
            indices[found]
        ]
    word_levels = np.split(stream.cover(passage_levels), stream.block_offsets[1:-1])
    block_fields = (
        _flatten_column(shard, name).tolist()
        for name in ("zones", "containers", "depths")
    )
    blocks = list(map(Block, pages.flatten().to_pylist(), *block_fields))
    bounds = pairwise(lengths_to_offsets(pages.value_lengths().to_numpy()))
    results = [
        _extract_page_text(blocks[start:stop], word_levels[start:stop], min_words)
        for start, stop in bounds
    ]
    field_types = {
        "text": pa.string(),
        "n_repeated_blocks": pa.int64(),
        "n_marked_blocks": pa.int64(),
    }
    columns = pa.array(results, pa.struct(field_types)).flatten()
    return pa.table(
        [shard["page_id"], shard["url"], *columns], ["page_id", "url", *field_types]
    )


def _extract_page_text(
    blocks: list[Block], word_levels: list[np.ndarray], min_run: int
) -> tuple[str, int, int]:
    """Return a page's text and block counts, given its blocks and their per-word repetition levels."""
    best_zone = max((block.zone for block in blocks), default=FURNITURE)
    if best_zone >= MAIN:
        in_article = eligible = [block.zone == best_zone for block in blocks]
        # A declared article that is mostly template is a duplicate of other articles; keep it intact.
        is_duplicate = (
            np.mean(np.concatenate([*compress(word_levels, in_article)]) == _TEMPLATE)
            > 0.8
        )
    else:
        (in_article, eligible), is_duplicate = (
            _infer_article_blocks(blocks, word_levels),
            False,
        )
    kept_texts, n_repeated, n_marked = [], 0, 0
    for (text, *_), levels, is_article, is_eligible in zip(
        blocks, word_levels, in_article, eligible
    ):
        max_level = (
            _UNIQUE if not is_article else _TEMPLATE if is_duplicate else _REPEATED
        )
        if levels.max() > max_level:
            text = _unique_runs(text, levels > max_level, min_run)
            n_repeated += 1
        if text and is_eligible:
            kept_texts.append(text)
        elif text:
            n_marked += 1
    return "\n".join(kept_texts), n_repeated, n_marked


def _infer_article_blocks(
    blocks: list[Block], word_levels: list[np.ndarray]
) -> tuple[list[bool], list[bool]]:
    """For a page with no declared article, flag the article blocks and the blocks to keep if unique.

    The article is the container with the highest word count, weighted by repetition level. Other
    plain text is eligible too, unless it is nested more deeply and follows all content at the
    article's depth, as comments do.
    """
    scores = Counter()
    for block, levels in zip(blocks, word_levels):
        if block.zone == PLAIN:
            scores[block.container, block.depth] += _ZONE_WEIGHTS[
                levels[: block.text.count(" ") + 1]
            ].sum()
    container, depth = max(scores, key=scores.get, default=(None, 0))
    in_article = [
        block.zone != FURNITURE and block.container == container for block in blocks
    ]
    content_indices = [
        i
        for i, (block, levels) in enumerate(zip(blocks, word_levels))
        if in_article[i]
        or (block.zone, block.depth, levels.max()) == (PLAIN, depth, _UNIQUE)
    ]
    return in_article, [
        in_article[i]
        or block.zone == PLAIN
        and (block.depth <= depth or i < content_indices[-1])
        for i, block in enumerate(blocks)
    ]


def _unique_runs(text: str, is_repeated: np.ndarray, min_run: int) -> str:
    """Join the runs of non-repeated words, dropping short ones such as a date in a fixed sentence."""
    runs = groupby(zip(is_repeated.tolist(), text.split(" ")), key=lambda pair: pair[0])
    unique = [[word for _, word in run] for repeated, run in runs if not repeated]
    return " ".join(word for run in unique if len(run) >= min_run for word in run)

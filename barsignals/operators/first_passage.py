"""Find the first subsequent quote that reaches each watch's price level.

Joining every watch to every later quote is quadratic. Instead, each key's quotes are numbered and
bucketed into the leaves of a segment tree whose nodes store each child's min and max price. A
watch probes each level once to find the nearest matching subtree, then descends it. This takes a
few equi-joins regardless of the distance to the match. Only the final join moves the quotes
themselves, to scan each watch's starting leaf and its next matching leaf.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barsignals.functions.sql import (
    aggregate,
    array,
    estimate_table_bytes,
    with_columns,
)
from barsignals.operators.joins import Lookup
from barsignals.operators.ordered import SkewAwareWindow, running_count
from barsignals.session import checkpoint, checkpoint_with_metrics

_CHILDREN = 128


def find_first_passage(
    events: DataFrame,
    window: SkewAwareWindow,
    build_predicate: Callable[[str, str], str],
    seen: str | None = None,
) -> DataFrame:
    """Return one row per ``watch`` with its keys and first matching ``quote`` (null if none).

    Each event has a ``quote`` struct with a ``price``, a ``watch`` struct that is unique within
    its key, or both. ``build_predicate(low, high)`` returns a SQL condition on the ``watch``. It
    must hold for the min and max of a set of quotes if and only if it holds for at least one of
    their prices. ``seen`` optionally names a column with the running quote count per key,
    including the current event, which avoids sorting the events.
    """
    keys = list(window.keys)
    if seen is None:
        numbered_events = window.scan(events, seen=running_count("quote IS NOT NULL"))
    else:
        numbered_events = with_columns(events, seen=seen)
    numbered_events, metrics = checkpoint_with_metrics(
        numbered_events.select(*keys, "seen", "quote", "watch"),
        longest="coalesce(max(seen), 0)",
    )
    leaves = aggregate(
        numbered_events.filter("quote IS NOT NULL"),
        [*keys, f"(seen - 1) DIV {_CHILDREN} AS leaf"],
        quotes="sort_array(collect_list(struct(seen, quote))).quote",
    )
    leaves = Lookup.of(leaves, [*keys, "leaf"])
    watches = numbered_events.filter("watch IS NOT NULL").select(*keys, "watch", "seen")
    matches = _find_next_matching_leaves(
        watches,
        leaves.table,
        keys,
        metrics["longest"],
        build_predicate("c.low", "c.high"),
    )

    candidate_leaves_expr = (
        f"explode(array_compact(array(seen DIV {_CHILDREN}, child)))"
    )
    probes = checkpoint(matches).selectExpr(
        *watches.columns, f"{candidate_leaves_expr} AS leaf"
    )
    later_quotes_expr = (
        f"slice(quotes, int(greatest(seen - leaf * {_CHILDREN}, 0)) + 1, {_CHILDREN})"
    )
    # Unlike a filter, this short-circuits the predicate after the first match in a leaf.
    first_match_expr = f"""aggregate({later_quotes_expr}, CAST(NULL AS {dict(numbered_events.dtypes)["quote"]}),
        (hit, q) -> coalesce(hit, IF({build_predicate("q.price", "q.price")}, q, NULL)))"""
    return aggregate(
        with_columns(leaves.join(probes, "left"), hit=first_match_expr),
        [*keys, "watch"],
        quote="min_by(hit, struct(leaf, -seen)) FILTER (WHERE hit IS NOT NULL)",
    )


def _find_next_matching_leaves(
    watches: DataFrame,
    leaves: DataFrame,
    keys: Sequence[str],
    longest: int,
    predicate: str,
) -> DataFrame:
    """Add ``child`` to each watch: the first matching leaf after its starting leaf, or null."""
    # Each level is identified by its width: the number of quotes covered by each child.
    widths = [_CHILDREN]
    while widths[-1] * _CHILDREN < longest:
        widths.append(widths[-1] * _CHILDREN)
    levels_expr = f"explode({array(f'{width}L' for width in widths)})"
    nodes, level_bytes = _build_tree(
        with_columns(leaves, width=levels_expr), keys, widths
    )

    probes = with_columns(
        with_columns(watches, width=levels_expr), node=f"seen DIV (width * {_CHILDREN})"
    )
    probes = Lookup(nodes, [*keys, "width", "node"], sum(level_bytes.values())).join(
        probes, "left"
    )
    first_match_expr = f"array_min(filter(children, c -> c.child > seen DIV width AND ({predicate})).child)"
    matches = aggregate(
        with_columns(probes, hit=first_match_expr),
        watches.columns,
        width="min(width) FILTER (WHERE hit IS NOT NULL)",
        child="min_by(hit, width) FILTER (WHERE hit IS NOT NULL)",
    )
    for width in reversed(widths[:-1]):
        level_nodes = nodes.filter(f"width = {width}").drop("width")
        level_probes = with_columns(
            checkpoint(matches), node=f"IF(width > {width}, child, NULL)"
        )
        matches = with_columns(
            Lookup(level_nodes, [*keys, "node"], level_bytes[width]).join(
                level_probes, "left"
            ),
            child=f"coalesce(array_min(filter(children, c -> {predicate}).child), child)",
        ).drop("node", "children")
    return matches


def _build_tree(
    leaves: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> tuple[DataFrame, dict[int, int]]:
    """Return the tree's internal nodes and the estimated size of each level in bytes."""
    price_ranges = aggregate(
        leaves,
        [*keys, "width", f"leaf * {_CHILDREN} DIV width AS child"],
        low="min(array_min(quotes.price))",
        high="max(array_max(quotes.price))",
    )
    nodes = aggregate(
        price_ranges,
        [*keys, "width", f"child DIV {_CHILDREN} AS node"],
        children="collect_list(struct(child, low, high))",
    )
    nodes, metrics = checkpoint_with_metrics(
        nodes,
        **{
            f"w{width}": estimate_table_bytes(nodes, f"width = {width}")
            for width in widths
        },
    )
    return nodes, {width: metrics[f"w{width}"] for width in widths}

"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Each document gets a sampling hash (``draw``). A source is repeated in full as many times as its
target allows, and the remainder is filled with the documents whose hash is below a threshold. The
threshold comes from a histogram of sizes by the hash's leading bits, and only the bucket that
contains it is refined.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, double, with_columns
from barsignals.llm.rows import PassthroughColumns
from barsignals.llm.text import word_count
from barsignals.session import checkpoint, checkpoint_and_coalesce

Weights = Mapping[str | None, float]

# Limits the collected and broadcast data, which has one row per source and budget.
MAX_SOURCES = 100_000
_DRAW_BITS, _BUCKET_BITS = 60, 10


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan giving the number of copies of each of ``docs`` for each of ``budgets``."""

    docs: DataFrame
    budgets: Sequence[float]
    draw: str
    sizes: DataFrame
    quotas: DataFrame

    def assignments(self, budget: float = 1.0) -> DataFrame:
        """Return each document's ``size`` and ``copies``, with its source's size and ``target``."""
        with_copies = self._with_copies(self.sizes, budget)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        passthrough = PassthroughColumns(self.docs)
        with_copies = self._with_copies(
            passthrough.board(source="source", draw=self.draw), budget
        )
        return passthrough.alight(
            with_columns(with_copies, copy="explode(array_repeat(0, copies))")
        )

    def _with_copies(self, hashed_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        joined = _with_quotas(
            hashed_docs, self.quotas.filter(f"budget = {double(budget)}")
        )
        return with_columns(joined, copies="int(passes) + int(draw < threshold)")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: str = word_count("text"),
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) per budget, a fraction of its size.

    ``weights`` is a mapping by source, or a function that builds one from the list of sources in
    code point order, nulls last. Null is treated like any other source. Sources without a weight
    are excluded. A source's sampled size is within half a document of its target, and no document
    is sampled more than ``max_repeats`` times. The mix for a smaller budget is a subset of the mix
    for a larger one.

    Null and empty texts have size 0. Rows with the same id and text are sampled equally often and
    count as one document for the tolerance above. Empty input produces empty mixes.
    """
    budgets = sorted(set(budgets))
    hash_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _DRAW_BITS})"
    )
    sizes = checkpoint(
        docs.selectExpr(
            "doc_id",
            "source",
            f"coalesce(bigint({size}), 0L) AS size",
            f"{hash_expr} AS draw",
        )
    )
    totals = dict(
        aggregate(sizes, ["source"], size="sum(size)").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values; group them first")
    if callable(weights):
        weights = weights(sorted(totals, key=lambda source: (source is None, source)))

    quotas = [
        (source, budget, totals[source], target, *divmod(target, totals[source] or 1))
        for budget in budgets
        for source, target in allocate_by_weight(
            budget * sum(totals.values()),
            weights,
            {source: max_repeats * total for source, total in totals.items()},
        ).items()
    ]
    column_names = [
        "quota_source",
        "budget",
        "source_size",
        "target",
        "passes",
        "missing",
    ]
    quotas_df = docs.sparkSession.createDataFrame(
        pa.table(
            {
                name: [quota[i] for quota in quotas]
                for i, name in enumerate(column_names)
            }
        ),
        "quota_source STRING, budget DOUBLE, source_size BIGINT, target DOUBLE, passes DOUBLE, "
        "missing DOUBLE",
    )
    return MixPlan(docs, budgets, hash_expr, sizes, _with_thresholds(quotas_df, sizes))


def allocate_by_weight(
    total: float, weights: Weights, limits: Weights
) -> dict[str | None, float]:
    """Split ``total`` by weight, redistributing any excess until no limit is exceeded."""
    targets = dict.fromkeys(limits, 0.0)
    active_weights = {
        source: weights[source] for source in limits if weights.get(source, 0) > 0
    }
    while active_weights:
        per_weight = total / math.fsum(active_weights.values())
        capped = [
            name
            for name, weight in active_weights.items()
            if weight * per_weight > limits[name]
        ]
        if not capped:
            return targets | {
                name: weight * per_weight for name, weight in active_weights.items()
            }
        for source in capped:
            targets[source] = float(limits[source])
            del active_weights[source]
        total -= math.fsum(limits[source] for source in capped)
    return targets


def _with_quotas(hashed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    return hashed_docs.join(F.broadcast(quotas), F.expr("source <=> quota_source"))


def _with_thresholds(quotas: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that brings each source's sample closest to its ``missing`` size.

    Each iteration resolves more bits of the thresholds, until their buckets hold one hash each.
    """
    quota_columns = [name for name in quotas.columns if name != "missing"]
    quotas = with_columns(quotas, threshold="0L")
    resolved = quotas.filter("missing = 0").drop("missing")
    pending = quotas.filter("missing > 0")
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket_docs = _with_quotas(sizes.filter("size > 0"), pending).filter(
            f"shiftright(draw ^ threshold, {shift + _BUCKET_BITS}) = 0"
        )
        histogram = aggregate(
            bucket_docs,
            [
                *quota_columns,
                "missing",
                f"shiftleft(shiftright(draw, {shift}), {shift}) AS threshold",
            ],
            size="sum(size)",
            is_single="min(draw) = max(draw)",
        )
        preceding_size = "sum(size) OVER (PARTITION BY quota_source, budget ORDER BY threshold) - size"
        boundaries, metrics = checkpoint_and_coalesce(
            with_columns(histogram, missing=f"missing - ({preceding_size})").filter(
                "missing > 0 AND missing <= size"
            ),
            crowded="count_if(NOT is_single)",
        )
        rounded_threshold = f"threshold + IF(2 * missing >= size, {1 << shift}L, 0L)"
        resolved = resolved.union(
            boundaries.filter("is_single").selectExpr(*quota_columns, rounded_threshold)
        )
        if not metrics["crowded"]:
            break
        pending = boundaries.filter("NOT is_single").drop("size", "is_single")
    return resolved

"""Carrying a caller's columns through an operator, and keeping one row of each group of copies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignals.functions.sql import (
    aggregate,
    to_aliased_columns,
    quote_columns,
    with_columns,
)
from barsignals.operators.joins import Lookup, join_lookup

# Tells documents apart even where ids are null or repeated. Rows with equal keys are repeats.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


@dataclass(frozen=True)
class PassthroughColumns:
    """The columns of ``table``, travelling under neutral names that clash with no working column.

    They stay separate columns, so those that nobody reads in the end are still pruned.
    """

    table: DataFrame

    @property
    def seats(self) -> list[str]:
        return [f"_seat_{number}" for number in range(len(self.table.columns))]

    def board(self, **inputs: str) -> DataFrame:
        """The renamed columns, and the operator's ``inputs`` as expressions on the table."""
        seated = dict(zip(self.seats, quote_columns(self.table.columns)))
        return self.table.select(*to_aliased_columns(seated | inputs))

    def alight(self, result: DataFrame, /, **outputs: str) -> DataFrame:
        """The table's columns, then ``outputs``, which replace any columns of the same name."""
        restored = [
            result[seat].alias(name)
            for seat, name in zip(self.seats, self.table.columns)
            if name.lower() not in outputs
        ]
        return result.select(*restored, *to_aliased_columns(outputs))


def keep_largest_id(members: DataFrame, group: str) -> DataFrame:
    """Choose the row that stays in each ``group``: the one with the largest id, null being least.

    ``members`` has each ``row_key`` once, with its number of ``repeats``, and is read twice. The
    result has a row for every repeat, with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.
    """
    groups = aggregate(
        members, [group], keeper="max(row_key)", group_size="sum(repeats)"
    )
    judged = join_lookup(
        members, groups.filter("group_size > 1"), [group], "left", load="group_size"
    )
    return with_columns(
        with_columns(judged, repeat="explode(sequence(1L, repeats))"),
        doc_id="row_key.doc_id",
        keep_id="coalesce(keeper, row_key).doc_id",
        group_size="coalesce(group_size, 1L)",
        kept="repeat = 1 AND row_key = coalesce(keeper, row_key)",
    ).drop("keeper", "repeat", "repeats")


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that a deduplication of them has kept.

    Only the keys of dropped rows are looked up, so texts are not shuffled while those are few.
    """
    dropped = aggregate(
        verdicts, ["row_key"], one_stays="bool_or(kept)", repeats="count(*)"
    )
    lookup = Lookup.of(
        dropped.filter("repeats > 1 OR NOT one_stays"), ["row_key"], load="repeats"
    )
    passengers = PassthroughColumns(docs)
    marked = lookup.join(passengers.board(row_key=ROW_KEY), "left")
    untouched = passengers.alight(marked.filter("one_stays IS NULL"))
    if lookup.table.filter("one_stays").isEmpty():
        return untouched
    whole = f"struct({', '.join(passengers.seats)})"
    first = f"min_by({whole}, xxhash64(to_json({whole})))"
    chosen = aggregate(marked.filter("one_stays"), ["row_key"], chosen=first).select(
        "chosen.*"
    )
    return untouched.union(passengers.alight(chosen))

"""Remove lines shared by many documents of the same host, using only Spark expressions.

Only line hashes are counted and shuffled. The result is joined back to the texts once, at the end.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, double
from barsignals.llm.rows import ROW_KEY, PassthroughColumns
from barsignals.llm.text import WORD_PATTERN, let, split_lines, split_words
from barsignals.operators.joins import join_lookup
from barsignals.session import materialize


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing lines (above a ``max_``) and then documents (below a ``min_``).

    ``max_docs`` applies regardless of host size. Setting ``max_host_share`` can only remove more
    lines, and never one that occurs in a single document.
    """

    max_docs: int = 5
    max_host_share: float | None = None
    min_words_left: int = 20
    min_share_left: float = 0.3


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``kept`` to every row.

    Lines are compared after lowercasing, replacing each number with 0 and normalising whitespace.
    For each value of the expression ``host``, including null, a line is counted once per distinct
    document. Documents with the same lines, including duplicate rows, count as one, so duplicates
    do not turn the original into boilerplate. Lines without words are never removed.

    ``kept`` is false if the removal leaves too few words, or if the text is null or had no words.
    Other columns are preserved unless they share a name with one of the four output columns.
    Empty input returns no rows.
    """
    passthrough = PassthroughColumns(docs)
    keyed = passthrough.board(
        row_key=ROW_KEY,
        host=f"xxhash64({host})",
        text="text",
        has_word=f"text RLIKE {WORD_PATTERN}",
    )
    normalised = "regexp_replace(lower(line), '[0-9]+', '0')"
    line_stats = let(
        "w",
        split_words(normalised),
        "named_struct('hash', xxhash64(w), 'words', size(w))",
    )
    hashed = materialize(
        keyed.selectExpr(
            "row_key",
            "host",
            f"transform({split_lines('text')}, line -> {line_stats}) AS l",
        )
    )
    removals = _removals_per_document(hashed, _find_frequent_lines(hashed, limits))
    joined = join_lookup(keyed, removals, ["row_key", "host"], "left", load="repeats")

    remaining = (
        "transform(array_except(sequence(0, size(l) - 1), removed), place -> l[place])"
    )
    cleaned = let("l", split_lines("text"), rf"array_join({remaining}, '\n')")
    min_words = f"greatest({limits.min_words_left}, {double(limits.min_share_left)} * all_words)"
    return passthrough.alight(
        joined,
        clean_text=f"IF(removed IS NULL, text, {cleaned})",
        n_removed_lines="IF(removed IS NULL, 0L, size(removed))",
        n_removed_words="coalesce(lost_words, 0L)",
        kept=f"coalesce(all_words - lost_words >= {min_words}, has_word, false)",
    )


def _find_frequent_lines(hashed: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return ``host``, ``hash`` and total occurrences (``uses``) for each line above a threshold."""
    contents = hashed.selectExpr("host", "xxhash64(l.hash) AS content", "l")
    occurrences = contents.selectExpr("host", "content", "inline(l)").filter(
        "words > 0"
    )
    per_document = aggregate(occurrences, ["host", "hash", "content"], uses="count(*)")
    per_line = aggregate(
        per_document, ["host", "hash"], docs="count(*)", uses="sum(uses)"
    )
    is_frequent = f"docs > {limits.max_docs}"
    if limits.max_host_share is not None:
        host_counts = aggregate(contents, ["host"], host_docs="count(DISTINCT content)")
        candidates = per_line.filter(f"{is_frequent} OR docs > 1")
        per_line = join_lookup(candidates, host_counts, ["host"], load="host_docs")
        is_frequent += f" OR docs > {double(limits.max_host_share)} * host_docs"
    return per_line.filter(is_frequent).select("host", "hash", "uses")


def _removals_per_document(hashed: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """For each document with frequent lines, return their positions and total word count."""
    all_words = "aggregate(l.words, 0L, (total, n) -> total + n) AS all_words"
    lines = (
        hashed.selectExpr("row_key", "host", all_words, "l")
        .selectExpr("row_key", "host", "all_words", "posexplode(l) AS (place, line)")
        .select("row_key", "host", "all_words", "place", "line.*")
        .filter("words > 0")
    )
    matches = aggregate(
        join_lookup(lines, frequent_lines, ["host", "hash"], load="uses"),
        ["row_key", "host", "all_words"],
        lost="collect_set(struct(place, words))",
        uses="count(*)",
    )
    return matches.selectExpr(
        "row_key",
        "host",
        "all_words",
        "lost.place AS removed",
        "aggregate(lost.words, 0L, (total, n) -> total + n) AS lost_words",
        "uses DIV size(lost) AS repeats",
    )

"""Word, symbol and repetition counts, computed with built-in Spark expressions only."""

from pyspark.sql import DataFrame

from barsignals.llm.rows import PassthroughColumns
from barsignals.llm.text import WORD_PATTERN, let, split_lines, split_words

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_POSITION_BITS = 31


def add_text_statistics(docs: DataFrame, ngram_size: int = 3) -> DataFrame:
    """Add or replace the statistic columns for each full ``text``. All are 0 for null text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts any of ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any word n-gram that occurs more than once in the text.
    """
    non_blank_lines = (
        f"filter({split_lines('text')}, line -> line RLIKE {WORD_PATTERN})"
    )
    counts = f"""named_struct(
        'n_words', size(w),
        'word_chars', length(array_join(w, '')),
        'n_symbols', regexp_count(coalesce(text, ''), '[#*$%&|<>]'),
        'n_dup_lines', {let("l", non_blank_lines, "size(l) - size(array_distinct(l))")},
        'n_repeat_words', {_count_repeated_words("w", ngram_size)})"""
    passthrough = PassthroughColumns(docs)
    with_counts = passthrough.board(counts=let("w", split_words("text"), counts))
    return passthrough.alight(
        with_counts, **{name: f"bigint(counts.{name})" for name in STATISTIC_COLUMNS}
    )


def _count_repeated_words(words: str, ngram_size: int) -> str:
    """Count the ``words`` covered by a repeated n-gram.

    Sorting integers is much faster than sorting strings, so each n-gram is packed into one integer
    (hash in the high bits, position in the low bits). Only n-grams that share a hash are then
    compared word by word.
    """
    ngram_hash = f"xxhash64({', '.join(f'{words}[i + {offset}]' for offset in range(ngram_size))})"
    packed_ngrams = f"""transform(
        sequence(0, size({words}) - {ngram_size}), i -> shiftleft({ngram_hash}, {_POSITION_BITS}) + i)"""
    candidates = _items_with_duplicate_key(
        packed_ngrams, f"shiftright({{}}, {_POSITION_BITS})"
    )
    position = f"int(number & {(1 << _POSITION_BITS) - 1})"
    candidate_ngrams = f"""transform({candidates}, number -> named_struct(
        'words', array_join(slice({words}, {position} + 1, {ngram_size}), ' '), 'place', {position}))"""
    repeated = _items_with_duplicate_key(candidate_ngrams, "{}.words")
    covered = f"flatten(transform({repeated}, r -> sequence(r.place, r.place + {ngram_size - 1})))"
    return f"IF(size({words}) <= {ngram_size}, 0, size(array_distinct({covered})))"


def _items_with_duplicate_key(items: str, key_template: str) -> str:
    """Sort ``items`` and keep those whose key equals that of an adjacent item."""
    key, prev_key, next_key = map(
        key_template.format, ("item", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    duplicates = (
        f"filter(sorted, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"
    )
    return let("sorted", f"sort_array({items})", duplicates)

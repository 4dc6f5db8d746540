"""DuckDB reference SQL for the corpus queries, limited to the columns that SQL can express."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size
    FROM documents)"""

TEXT_STATISTICS = f"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three_words
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
FROM parts LEFT JOIN covered USING (doc_id)"""

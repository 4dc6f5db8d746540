r"""Format conversations as training text with a loss mask, using only native Spark expressions.

A turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. Consecutive messages
with the same role are merged into one turn, separated by ``<more>``.

Anything in a role or text that looks like a marker is escaped with an extra backslash after its
``<``: ``</turn>`` becomes ``<\/turn>``, and ``<\/turn>`` becomes ``<\\/turn>``. This prevents
marker injection, is reversible, and leaves all other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate, array
from barsignals.llm.text import let, literal
from barsignals.operators.ordered import SkewAwareWindow, row_number

_OPEN = "'<turn>'"
_TEXT = "'<text>'"
_MORE = "'<more>'"
_CLOSE = r"'</turn>\n'"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text|more)>)"

_MERGED_TURNS_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def format_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_messages: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``text``, ``n_merged_turns`` and ``loss_spans``: the half-open
    code point ranges covering content from ``trained_roles``, excluding markers. Conversations
    are split into one row per ``part`` of at most ``max_messages`` messages, so a long
    conversation is never collected into a single row.

    Null roles and texts become empty strings. Messages are ordered by turn (nulls last), then by
    role and text, and duplicates are kept. Rows with a null ``conv_id`` are dropped.
    """
    normalized = messages.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}L) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "spark_partition_id() AS origin",
    )
    window = SkewAwareWindow(
        ["conv_id"], ["turn", "role", "text", "origin"], "shiftright(turn, 12)"
    )
    message = f"struct(place, {escape('role')} AS role, {escape('text')} AS text)"
    parts = aggregate(
        window.scan(normalized, place=row_number()),
        ["conv_id", f"(place - 1) DIV {max_messages} AS part"],
        messages=f"sort_array(collect_list({message}))",
    )
    segments = _render_segments(_merge_consecutive_roles("messages"), trained_roles)
    return parts.selectExpr("conv_id", "part", f"{segments} AS pieces").selectExpr(
        "conv_id",
        "part",
        "array_join(transform(pieces, p -> concat(p.head, p.text, p.tail)), '') AS text",
        "size(filter(pieces, p -> p.tail != '')) AS n_merged_turns",
        f"{_loss_spans('pieces')} AS loss_spans",
    )


def escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<{_MARKER_LOOKAHEAD}', r'<\\')"


def unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\{_MARKER_LOOKAHEAD}', '<')"


def parse_messages(formatted: str) -> str:
    """Parse formatted text back into each message's original ``role`` and ``text``."""
    role = unescape(f"substring(substring_index(t, {_TEXT}, 1), length({_OPEN}) + 1)")
    return f"""flatten(transform(
        filter(split({formatted}, {_CLOSE}), t -> t != ''),
        t -> transform(
            split(substring_index(t, {_TEXT}, -1), {_MORE}),
            said -> named_struct('role', {role}, 'text', {unescape('said')}))))"""


def extract_loss_text(formatted: str, spans: str) -> str:
    """Unescape and concatenate the text covered by the loss spans, without separators."""
    span_text = unescape(f"substring({formatted}, s.start + 1, s.stop - s.start)")
    return f"array_join(transform({spans}, s -> {span_text}), '')"


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation's parsed messages and loss text.

    These verify that formatting is lossless. A digest needs a single string, so unlike
    formatting, this collects all parts of a conversation into one row.
    """
    transcript = (
        r"array_join(transform(said, m -> concat(m.role, '\n', m.text, '\n')), '')"
    )
    parsed_part = let(
        "said",
        parse_messages("text"),
        f"""named_struct(
            'part', part, 'messages', size(said), 'transcript', {transcript},
            'loss', {extract_loss_text('text', 'loss_spans')})""",
    )
    conversations = aggregate(
        formatted.selectExpr(
            "conv_id", "length(text) AS chars", f"{parsed_part} AS read"
        ),
        ["conv_id"],
        parts="sort_array(collect_list(read))",
        formatted_chars="sum(chars)",
    )
    return conversations.selectExpr(
        "conv_id",
        "aggregate(parts.messages, 0L, (total, n) -> total + n) AS n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _merge_consecutive_roles(messages: str) -> str:
    """Merge sorted messages into turns, each holding a role and its consecutive texts."""
    return f"""aggregate(
        {messages},
        CAST(array() AS {_MERGED_TURNS_TYPE}),
        (turns, m) -> IF(
            try_element_at(turns, -1).role <=> m.role,
            array_append(
                slice(turns, 1, size(turns) - 1),
                named_struct(
                    'role', m.role, 'texts', array_append(element_at(turns, -1).texts, m.text))),
            array_append(turns, named_struct('role', m.role, 'texts', array(m.text)))))"""


def _render_segments(turns: str, trained_roles: Sequence[str]) -> str:
    """Flatten turns into one segment per message, with its leading and trailing markers."""
    roles = f"CAST({array(map(literal, trained_roles))} AS ARRAY<STRING>)"
    return f"""flatten(transform({turns}, t -> transform(t.texts, (said, i) -> named_struct(
        'head', IF(i = 0, concat({_OPEN}, t.role, {_TEXT}), {_MORE}),
        'text', said,
        'tail', IF(i = size(t.texts) - 1, {_CLOSE}, ''),
        'is_trained', array_contains({roles}, t.role)))))"""


def _loss_spans(segments: str) -> str:
    start = "so_far.chars + length(p.head)"
    span = f"named_struct('start', {start}, 'stop', {start} + length(p.text))"
    return f"""aggregate(
        {segments},
        named_struct('chars', 0, 'spans', CAST(array() AS {_SPANS_TYPE})),
        (so_far, p) -> named_struct(
            'chars', {start} + length(p.text) + length(p.tail),
            'spans', IF(p.is_trained, array_append(so_far.spans, {span}), so_far.spans)),
        so_far -> so_far.spans)"""

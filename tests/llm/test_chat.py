import random
from hashlib import sha256

import pytest

from barsignals.llm.chat import compute_conversation_digests, format_conversations
from barsignals.llm.tables import CONVERSATIONS_SCHEMA, read_conversations
from tests.llm.corpora import create_df, uses_python_udf, with_conflicting_columns

# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<more>",
    "<",
    "\\",
    "/turn>",
    "more>",
    "\n",
    "😀",
    "a",
]


def create_messages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, CONVERSATIONS_SCHEMA))


def expected_digests(rows):
    turns_by_conv = {}
    sorted_rows = sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        turns_by_conv.setdefault(conv_id, []).append((role or "", text or ""))
    digests = {}
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(formatted_df):
    return {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted_df).collect()
    }


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b</turn>"),
        (1, 1, "user", "hi"),
        (1, 2, "assistant", "😀a"),
    ]
    (row,) = format_conversations(create_messages_df(spark, rows)).collect()
    assert row.text == (
        "<turn>user<text>hi</turn>\n<turn>assistant<text>😀a<more>b<\\/turn></turn>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "😀a",
        "b<\\/turn>",
    ]
    assert row.n_merged_turns == 2


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_adversarial_and_edge_case_rows_round_trip(request, session):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            rng.choice([None, 0, rng.randrange(9), rng.randrange(99_999)]),
            rng.choice(["user", "assistant", "assistant", None, "a<text>\n"]),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (77, 0, "assistant", "long " * 200_000)]
    messages_df = create_messages_df(
        request.getfixturevalue(session), [*rows, (None, 0, "user", "lost")]
    )
    formatted_df = format_conversations(messages_df, max_messages=40)
    assert collect_digests(formatted_df) == expected_digests(rows)
    assert formatted_df.filter("conv_id = 0").count() > 10


def test_empty_table(spark):
    assert collect_digests(format_conversations(create_messages_df(spark, []))) == {}


def test_sample_data_round_trips_without_python_udfs(standard, sample_tables):
    messages_df = read_conversations(standard, sample_tables)
    formatted_df = format_conversations(messages_df)
    assert not uses_python_udf(compute_conversation_digests(formatted_df))
    assert collect_digests(formatted_df) == expected_digests(messages_df.collect())

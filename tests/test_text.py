"""Test parsing and formatting of numbers, timestamps and log fields."""

from barsignals.functions import text
from barsignals.functions.sql import with_columns
from barsignals.operators import log_format
from tests.rows import collect_tuples


def evaluate_on_texts(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame([(value,) for value in texts], "t STRING")
    return dict(collect_tuples(df, "t", "t", expression))


def test_number_parsing(spark):
    valid = {"5": 5, "5.": 5, ".5": 0.5, " -1.25 ": -1.25, "+2e-05": 2e-5, "1E3": 1000}
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "1 2",
        "1,5",
        "1f",
        "0x10",
        "inf",
        "1e309",
        "\t1",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_on_texts(spark, text.number("t"), expected) == expected


def test_timestamp_parsing_ignores_session_time_zone(cramped):
    equivalent = [
        "2024-02-29T23:30:00Z",
        " 2024-03-01T01:30:00+02:00 ",
        "2024-02-29T23:00:00-00:30",
    ]
    invalid = ["2023-02-29T00:00:00Z", "2024-01-01T00:00:60Z", "2024-01-01T00:00:00"]
    invalid += ["2024-01-01 00:00:00Z", "2024-1-1T00:00:00Z", "2024-01-01T00:00:00.5Z"]
    expected = dict.fromkeys(equivalent, "20240229_233000") | dict.fromkeys(invalid)
    assert (
        evaluate_on_texts(
            cramped, log_format.format_run_id(text.parse_timestamp("t")), expected
        )
        == expected
    )


def test_decode_parses_long_weight_list_without_truncation(spark):
    fields = dict.fromkeys([*log_format.FIELDS, "file_name"], "''")
    fields["model_weights"] = "'[[' || repeat(' 0.  -1e-3', 50000) || ']]'"
    decoded = log_format.decode(with_columns(spark.range(1), **fields))
    assert collect_tuples(decoded, "id", "size(weights)", "weights[99999]") == [
        (100_000, -0.001)
    ]


def test_margins_are_logged_without_trailing_zeros(spark):
    decisions = with_columns(
        spark.range(1, 1000).toDF("margin_milli"),
        **dict.fromkeys(["current_price", "entry_price", "probability"], "1D"),
        ts="timestamp_seconds(0)",
        action="'HOLD'",
        held="true",
        horizon="7",
        model_weights="''",
    )
    expected = [(f"({milli / 1000}, 7)",) for milli in range(1, 1000)]
    assert (
        collect_tuples(log_format.encode(decisions), "margin_milli", "parameters")
        == expected
    )

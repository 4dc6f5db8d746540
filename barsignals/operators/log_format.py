"""Encode and decode the nine text fields of a decision log line."""

from pyspark.sql import DataFrame

from barsignals.functions import text
from barsignals.functions.scoring import MODEL_MARGIN
from barsignals.functions.sql import double, is_finite, with_columns
from barsignals.functions.times import format_utc

# The CSV header of each field, in the order in which the bots write them.
HEADERS = {
    "logged_at": "Timestamp",
    "action": "Action",
    "parameters": "Parameters",
    "model_weights": "Model Weights",
    "buy_price": "Buy Price",
    "current_price": "Current Price",
    "profit_margin": "Profit Margin",
    "in_position": "In Position",
    "buy_probability": "Buy Probability",
}
FIELDS = list(HEADERS)

# Sentinel value that a bot logs when it has no buy price.
UNSET_BUY_PRICE = double(0.01)

_NUMBER_FIELDS = ["buy_price", "current_price", "profit_margin", "buy_probability"]
_FILE_NAME_PATTERN = r"r'\Atrading_log_(\d{8}_\d{6})\.csv\z'"
_PARAMETERS_PATTERN = text.full_match_pattern(
    rf"\( *+({text.DECIMAL_PATTERN}) *+, *+(\d{{1,9}}) *+\)"
)
_WEIGHTS_PATTERN = text.full_match_pattern(
    rf"\[\[ *+{text.DECIMAL_PATTERN}(?: ++{text.DECIMAL_PATTERN})*+ *+\]\]"
)


def format_run_id(started_at: str) -> str:
    """Format a run's start time as ``yyyyMMdd_HHmmss`` in UTC."""
    return f"translate({format_utc(started_at)}, ' -:', '_')"


def file_name(started_at: str) -> str:
    """Build the log file name for the given start time."""
    return f"concat('trading_log_', {format_run_id(started_at)}, '.csv')"


def format_weights(coef: str) -> str:
    """Format a weight array as ``[[w1 w2 ...]]``, with eight decimal places."""
    return f"concat('[[', array_join(transform({coef}, w -> printf('%.8f', w)), ' '), ']]')"


def decode(raw_df: DataFrame) -> DataFrame:
    """Parse the text fields into typed columns. Missing or malformed values become null.

    ``logged_at`` becomes ``ts``, ``parameters`` becomes ``margin`` and ``horizon``, and
    ``model_weights`` becomes ``weights``. ``run_id`` is extracted from ``file_name``.
    """
    extracted_df = with_columns(
        raw_df,
        _margin=f"try_cast(nullif(regexp_extract(parameters, {_PARAMETERS_PATTERN}, 1), '') AS DOUBLE)",
        _weights=f"""IF(model_weights RLIKE {_WEIGHTS_PATTERN},
            try_cast(split(btrim(model_weights, '[] '), ' +') AS ARRAY<DOUBLE>), NULL)""",
    )
    has_margin = is_finite("_margin")
    has_weights = (
        f"{is_finite('array_min(_weights)')} AND {is_finite('array_max(_weights)')}"
    )
    horizon_expr = (
        f"try_cast(regexp_extract(parameters, {_PARAMETERS_PATTERN}, 2) AS INT)"
    )
    typed_df = with_columns(
        extracted_df,
        run_id=f"nullif(regexp_extract(file_name, {_FILE_NAME_PATTERN}, 1), '')",
        ts=text.parse_timestamp_ntz("logged_at"),
        margin=f"IF({has_margin}, _margin, NULL)",
        horizon=f"IF({has_margin}, {horizon_expr}, NULL)",
        weights=f"IF({has_weights}, _weights, NULL)",
        in_position=text.parse_boolean("in_position"),
        **{name: text.number(name) for name in _NUMBER_FIELDS},
    )
    return typed_df.drop(
        "logged_at", "parameters", "model_weights", "_margin", "_weights"
    )


def encode(decisions: DataFrame) -> DataFrame:
    """Add the nine log fields to each decision, keeping numeric fields numeric.

    The input must include its model's formatted ``model_weights``. Each line records the state
    after the action.
    """
    return with_columns(
        decisions,
        logged_at=format_utc("ts"),
        parameters=f"concat('(', {MODEL_MARGIN}, ', ', horizon, ')')",
        model_weights="IF(action = 'STOP_LOSS', NULL, model_weights)",
        buy_price=f"IF(action = 'BUY', current_price, coalesce(entry_price, {UNSET_BUY_PRICE}))",
        profit_margin=f"coalesce({MODEL_MARGIN}, 0D)",
        in_position="IF(action = 'BUY' OR action = 'HOLD' AND held, 'True', 'False')",
        buy_probability="probability",
    )

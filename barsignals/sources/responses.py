"""Parse broker JSON responses into records with the same string fields as ``raw_bars``."""

from pyspark.sql import DataFrame

from barsignals.functions.sql import with_columns
from barsignals.operators.bars import TEXT_FIELDS

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark returns the same text for a JSON object and a string that encodes it. Valid fields never
# contain quotes, so masking escaped quotes ensures that only actual objects can be parsed.
_SANITIZED_BODY = r"""regexp_replace(body, r'(\\\\)|\\"|\\u0022', '$1?')"""

# Spark ignores trailing content after the first JSON value. The sentinel appended to the body
# is reached only if the body is exactly one well-formed array.
_SENTINEL = "string(xxhash64(body))"
_PARSED_BODY = f"""from_json(concat('[', {_SANITIZED_BODY}, ',["', {_SENTINEL}, '"]]'),
                        'ARRAY<ARRAY<STRING>>', {_STRICT_JSON_OPTIONS})"""
_FAILURE_REASON = f"""CASE
    WHEN body IS NULL THEN 'no body'
    WHEN NOT get(_parsed, 1) <=> array({_SENTINEL}) OR get(_parsed, 0) IS NULL
        THEN IF(body RLIKE r'\\A\\s*\\[', 'damaged array', 'not an array')
    WHEN size(_parsed[0]) = 0 THEN 'empty array' END"""


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per array ``element``, or a single ``failure`` row."""
    validated_df = with_columns(
        with_columns(responses, _parsed=_PARSED_BODY), failure=_FAILURE_REASON
    )
    return validated_df.selectExpr(
        "response_id",
        "symbol",
        "fetched_at",
        "failure",
        "IF(failure IS NULL, NULL, body) AS body",
        "posexplode_outer(IF(failure IS NULL, _parsed[0], NULL)) AS (element_no, element)",
    )


def get_failed_responses(exploded_df: DataFrame) -> DataFrame:
    """Return responses that produced no elements, with their body and failure reason."""
    return exploded_df.filter("failure IS NOT NULL").drop("element_no", "element")


def extract_response_records(exploded_df: DataFrame) -> DataFrame:
    """Extract each element's string fields without validation and add a 1-based ``entry_no``."""
    json_keys = ", ".join(f"'{name}'" for name in TEXT_FIELDS)
    return exploded_df.filter("element_no IS NOT NULL").selectExpr(
        "response_id",
        "element_no + 1 AS entry_no",
        "symbol",
        "fetched_at",
        "element",
        f"json_tuple(element, {json_keys}) AS ({', '.join(TEXT_FIELDS)})",
    )

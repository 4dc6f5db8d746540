"""DuckDB reference SQL for the bar queries."""

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if it is invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *') AND isfinite({value})"
    )
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def _parse_records_sql(source: str) -> str:
    timestamp_pattern = (
        f" *{DATE_PATTERN}T{TIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-9]{{2}}) *"
    )
    return f"""
    SELECT * EXCLUDE (volume),
        CASE WHEN regexp_full_match(begins_at, '{timestamp_pattern}')
             THEN try_cast(trim(begins_at) AS TIMESTAMPTZ) END AS ts,
        {number("open_price")} AS open, {number("high_price")} AS high,
        {number("low_price")} AS low, {number("close_price")} AS close,
        {number("volume")} AS volume
    FROM {source}"""


_VALID_BAR_CONDITION = """symbol <> '' AND ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL"""
_BAR_COLUMNS = "symbol, ts, open, high, low, close, volume"

VALID_RECORDS = (
    f"SELECT * FROM ({_parse_records_sql('raw_bars')}) WHERE {_VALID_BAR_CONDITION}"
)

CLEAN_BARS = f"""
SELECT {_BAR_COLUMNS}, fetched_at FROM ({VALID_RECORDS})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, record_id DESC) = 1
"""

EXPORTED_BARS = f"SELECT {_BAR_COLUMNS} FROM ({CLEAN_BARS})"

RESPONSE_BARS = f"""
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM fetch_responses
), elements AS (
    SELECT response_id, symbol, fetched_at, unnest(elements) AS e,
        generate_subscripts(elements, 1)::INTEGER AS entry_no
    FROM arrays
), records AS (
    SELECT response_id, entry_no, symbol, fetched_at, e ->> 'begins_at' AS begins_at,
        e ->> 'open_price' AS open_price, e ->> 'high_price' AS high_price,
        e ->> 'low_price' AS low_price, e ->> 'close_price' AS close_price,
        e ->> 'volume' AS volume
    FROM elements
)
SELECT response_id, entry_no, {_BAR_COLUMNS}, fetched_at FROM ({_parse_records_sql("records")}) WHERE {_VALID_BAR_CONDITION}
"""

LATEST_RESPONSE_BARS = f"""
SELECT {_BAR_COLUMNS}, fetched_at, response_id FROM ({RESPONSE_BARS})
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
"""

MERGED_BARS = f"""
WITH stored AS ({CLEAN_BARS}), merged AS (
    SELECT {_BAR_COLUMNS}, fetched_at
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM ({LATEST_RESPONSE_BARS}))
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ts ORDER BY fetched_at DESC, response_id DESC NULLS LAST) = 1
)
SELECT m.*, CASE WHEN s.ts IS NULL THEN 'inserted'
    WHEN [m.open, m.high, m.low, m.close, m.volume] = [s.open, s.high, s.low, s.close, s.volume]
    THEN 'unchanged' ELSE 'revised' END AS outcome
FROM merged m LEFT JOIN stored s ON m.symbol = s.symbol AND m.ts = s.ts
"""

REJECTED_RECORDS = f"""
WITH checked AS (
    SELECT record_id, symbol, ts, count(*) AS copies, list_filter([
        CASE WHEN coalesce(symbol, '') = '' THEN 'symbol' END,
        CASE WHEN ts IS NULL THEN 'begins_at' END,
        CASE WHEN open IS NULL THEN 'open_price' END,
        CASE WHEN high IS NULL THEN 'high_price' END,
        CASE WHEN low IS NULL THEN 'low_price' END,
        CASE WHEN close IS NULL THEN 'close_price' END,
        CASE WHEN volume IS NULL THEN 'volume' END], lambda c: c IS NOT NULL) AS bad_columns
    FROM ({_parse_records_sql("raw_bars")}) GROUP BY ALL
)
SELECT record_id, bad_columns, copies, b.ts IS NOT NULL AS covered
FROM checked c LEFT JOIN ({CLEAN_BARS}) b ON c.symbol = b.symbol AND c.ts = b.ts
WHERE len(bad_columns) > 0
"""

COVERAGE = f"""
WITH stepped AS (
    SELECT *, (epoch(ts) - epoch(lag(ts) OVER w))::BIGINT AS step,
        row_number() OVER w - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS island
    FROM ({CLEAN_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (step > 3600) AS n_gaps, max(step) AS longest_step_seconds,
    count(*) FILTER (volume = 0) AS n_zero_volume, max(flat) AS longest_flat
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, close, island) AS flat FROM stepped)
GROUP BY symbol
"""

REVISIONS = f"""
WITH fetches AS (
    SELECT *, row_number() OVER w AS fetch_no, close <> lag(close) OVER w AS changed,
        row_number() OVER (PARTITION BY symbol, ts, close ORDER BY fetched_at, record_id) > 1
            AS seen_before
    FROM (SELECT DISTINCT symbol, ts, close, fetched_at, record_id FROM ({VALID_RECORDS}))
    WINDOW w AS (PARTITION BY symbol, ts ORDER BY fetched_at, record_id)
)
SELECT symbol, ts, count(*) AS n_records, count(*) FILTER (changed) AS n_changes,
    arg_min(close, fetch_no) AS first_close, arg_max(close, fetch_no) AS last_close,
    max(fetched_at) FILTER (changed) AS settled_at, bool_or(changed AND seen_before) AS reverted
FROM fetches GROUP BY symbol, ts HAVING n_changes > 0
"""

VALID_TICKS = """
SELECT DISTINCT tick_id, symbol, ts, price, quantity FROM price_ticks
WHERE symbol <> '' AND ts IS NOT NULL AND isfinite(price) AND isfinite(quantity)
"""

_ON_TIME_TICKS = (
    f"{VALID_TICKS} AND received_at >= ts AND received_at < ts + INTERVAL 72 HOUR"
)

_HOURLY_BARS_TEMPLATE = """
SELECT symbol, start AS ts, first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY traded_at, tick_id) AS close,
    sum(quantity) AS volume, count(*) AS n_ticks
FROM (SELECT * RENAME (ts AS traded_at),
          timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS start
      FROM ({ticks}))
GROUP BY symbol, start
"""

HOURLY_BARS = _HOURLY_BARS_TEMPLATE.format(ticks=VALID_TICKS)

CLOSED_HOURLY_BARS = f"""
SELECT * FROM ({_HOURLY_BARS_TEMPLATE.format(ticks=_ON_TIME_TICKS)})
WHERE ts + INTERVAL 1 HOUR <= (SELECT max(ts) FROM ({_ON_TIME_TICKS})) - INTERVAL 72 HOUR
"""

ROLLED_UP_BARS = f"""
SELECT symbol, bar_interval, start AS ts, arg_min(open, bar_ts) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, bar_ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT * RENAME (ts AS bar_ts),
          timezone('UTC', date_trunc(bar_interval, timezone('UTC', ts))) AS start
      FROM (SELECT *, unnest(['hour', 'day', 'week']) AS bar_interval FROM ({CLEAN_BARS})))
GROUP BY symbol, bar_interval, start
"""

TRAILING_SPAN = f"""
SELECT symbol, ts, max(ts) OVER (PARTITION BY symbol) AS as_of, open, high, low, close, volume
FROM ({CLEAN_BARS}) QUALIFY ts > as_of - INTERVAL 720 HOUR
"""

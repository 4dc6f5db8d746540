"""Decision log queries in DuckDB SQL."""

from barsignals.operators.log_format import FIELDS, HEADERS
from barsignals.plans.bars_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    DECIMAL_PATTERN,
    number,
)
from barsignals.plans.indicators_sql import FEATURE_NAMES
from barsignals.plans.scoring_sql import to_cents_expr
from barsignals.plans.training_sql import NUMBERED_BARS

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(cells[list_position(header, '{header}')], '') AS {name}"
    for name, header in HEADERS.items()
)

FILE_LINES = rf"""
WITH files AS (
    SELECT * EXCLUDE (content), regexp_extract_all(content, '[^\r\n]+') AS lines
    FROM log_files WHERE suffix(file_name, '.csv')
), split AS (
    SELECT * EXCLUDE (line), list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda c: CASE WHEN prefix(c, '"')
            THEN replace(regexp_replace(c, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE c END
        ) AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS n
          FROM files)
)
SELECT file_id, account_id, symbol, file_name, {_COLUMNS_BY_HEADER}
FROM split JOIN (SELECT file_id, cells AS header FROM split WHERE n = 1) USING (file_id)
WHERE n > 1
"""

_LINE_COLUMNS = ", ".join(["account_id", "symbol", "file_name", *FIELDS])

EXTENDED_ARCHIVE = f"""
SELECT 'archive' AS origin, {_LINE_COLUMNS} FROM decision_log
UNION ALL SELECT 'file', {_LINE_COLUMNS} FROM ({FILE_LINES})
"""


def _decode_log_sql(relation: str) -> str:
    params_pattern = rf"^ *\( *({DECIMAL_PATTERN}) *, *([0-9]{{1,9}}) *\) *$"
    return rf"""
    SELECT row_id, account_id, symbol, file_name,
        nullif(regexp_extract(file_name, '^trading_log_([0-9]{{8}}_[0-9]{{6}})\.csv$', 1), '')
            AS run_id,
        CASE WHEN regexp_full_match(logged_at, ' *{DATE_PATTERN} {TIME_PATTERN} *')
             THEN try_cast(trim(logged_at) AS TIMESTAMP) END AS ts,
        action, margin,
        CASE WHEN margin IS NOT NULL
             THEN try_cast(regexp_extract(parameters, '{params_pattern}', 2) AS INTEGER) END AS horizon,
        CASE WHEN len(listed) > 0 AND list_count(listed) = len(listed) THEN listed END AS weights,
        {number("buy_price")} AS buy_price, {number("current_price")} AS current_price,
        {number("profit_margin")} AS profit_margin,
        CASE lower(trim(in_position, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
            AS in_position,
        {number("buy_probability")} AS buy_probability
    FROM (SELECT *, {number(f"regexp_extract(parameters, '{params_pattern}', 1)")} AS margin,
              list_transform(regexp_extract_all(
                  regexp_extract(model_weights, '^ *\[\[(.*)\]\] *$', 1), '[^ ]+'),
                  lambda w: {number("w")}) AS listed
          FROM {relation})"""


def _segment_log_sql(log_query: str) -> str:
    return f"""
    SELECT *, count(*) FILTER (new_segment) OVER (PARTITION BY account_id, symbol ORDER BY seq)
        AS segment
    FROM (SELECT *, row_number() OVER w AS seq,
              date_diff('second', lag(ts) OVER w, ts) AS gap_seconds,
              coalesce(gap_seconds > 36000, false) AS new_segment
          FROM ({log_query}) WHERE ts IS NOT NULL
          WINDOW w AS (PARTITION BY account_id, symbol ORDER BY ts, row_id))"""


_LOG = _decode_log_sql("decision_log")
_SEGMENTED_LOG = _segment_log_sql(_LOG)

DECODED_LOG = f"SELECT * EXCLUDE (file_name) FROM ({_LOG})"

FILE_TIMELINE = f"""
SELECT account_id, symbol, file_name, ts, segment, action, current_price, buy_probability,
    in_position, coalesce(action = 'BUY', false) AS is_buy
FROM ({_segment_log_sql(_decode_log_sql(f"(SELECT *, file_id AS row_id FROM ({FILE_LINES}))"))})
"""

LOG_SEGMENTS = f"""
SELECT row_id, account_id, symbol, ts, seq, gap_seconds, new_segment, segment, current_price,
    buy_probability
FROM ({_SEGMENTED_LOG})
"""

SEGMENT_SUMMARY = f"""
SELECT account_id, symbol, segment, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    count(*) FILTER (in_position) AS n_in_position, count(*) FILTER (action = 'BUY') AS n_buy,
    count(*) FILTER (action = 'STOP_LOSS') AS n_stop_loss,
    arg_min(current_price, seq) AS first_price, arg_max(current_price, seq) AS last_price,
    avg(buy_probability) AS mean_probability, max(buy_probability) AS max_probability
FROM ({_SEGMENTED_LOG}) GROUP BY account_id, symbol, segment
"""

SESSIONS = f"""
SELECT account_id, symbol, first_ts, last_ts, n_rows, n_in_position, n_buy, max_probability
FROM ({SEGMENT_SUMMARY})
"""

POSITION_INTERVALS = f"""
SELECT row_id, account_id, symbol, segment, ts, in_position,
    count(*) FILTER (changed) OVER (PARTITION BY account_id, symbol, segment ORDER BY seq)
        AS stretch,
    current_price
FROM (SELECT *, in_position <> lag(in_position) OVER (
          PARTITION BY account_id, symbol, segment ORDER BY seq) AS changed
      FROM ({_SEGMENTED_LOG}) WHERE in_position IS NOT NULL)
"""

BUY_ACTIONS = f"""
SELECT row_id, account_id, symbol, segment, ts, current_price, buy_probability
FROM ({_SEGMENTED_LOG}) WHERE action = 'BUY'
"""

BUY_OUTCOMES = f"""
WITH log AS ({_SEGMENTED_LOG}), buys AS (
    SELECT row_id, account_id, symbol, ts, seq, current_price AS price,
        CASE WHEN current_price > 0 THEN {to_cents_expr("current_price * (1 + profit_margin)")} END
            AS limit_price
    FROM log WHERE action = 'BUY'
), exits AS (
    SELECT b.row_id, (price - current_price) / price >= 0.05 AS stopped,
        l.row_id AS exit_row_id, l.ts AS exit_ts, current_price AS exit_price
    FROM buys b JOIN log l ON l.account_id = b.account_id AND l.symbol = b.symbol AND l.seq > b.seq
    WHERE limit_price IS NOT NULL AND (stopped OR current_price >= limit_price)
    QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY l.seq) = 1
)
SELECT row_id, account_id, symbol, ts, price, limit_price,
    CASE WHEN limit_price IS NULL THEN 'unknown' WHEN stopped THEN 'stop'
         WHEN NOT stopped THEN 'limit' ELSE 'open' END AS outcome,
    exit_row_id, exit_ts, exit_price
FROM buys LEFT JOIN exits USING (row_id)
"""

CYCLES = f"""
SELECT *, date_diff('second', lag(ts) OVER w, ts) AS cycle,
    state IS NOT DISTINCT FROM lag(state) OVER w AS unchanged
FROM (SELECT *, struct_pack(margin, horizon, weights, current_price, buy_probability) AS state
      FROM ({_LOG}) WHERE ts IS NOT NULL)
WINDOW w AS (PARTITION BY account_id, symbol, file_name ORDER BY ts, row_id)
"""

RUN_SUMMARY = f"""
SELECT * EXCLUDE (first_row_id), date_diff('second', max(last_ts) OVER (
    PARTITION BY account_id, symbol ORDER BY first_ts, first_row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), first_ts) AS downtime_seconds
FROM (SELECT account_id, symbol, file_name, count(*) AS n_rows, min(ts) AS first_ts,
          max(ts) AS last_ts, median(cycle::DOUBLE) AS median_cycle_seconds,
          max(cycle) AS max_cycle_seconds, count(cycle) FILTER (unchanged) AS n_unchanged,
          min(row_id) AS first_row_id
      FROM ({CYCLES}) GROUP BY account_id, symbol, file_name)
"""

RULE_FINDINGS = f"""
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN coalesce(action, '') NOT IN ('BUY', 'HOLD', 'STOP_LOSS')
             THEN 'unknown_action' END,
        CASE WHEN action = 'BUY' AND buy_probability < 0.7 THEN 'weak_buy' END,
        CASE WHEN action = 'BUY' AND NOT in_position THEN 'failed_buy' END,
        CASE WHEN action = 'HOLD' AND NOT in_position AND buy_probability >= 0.7
             THEN 'missed_buy' END,
        CASE WHEN action = 'STOP_LOSS' AND loss < 0.05 THEN 'early_stop' END,
        CASE WHEN action = 'HOLD' AND in_position AND loss >= 0.05 THEN 'missed_stop' END,
        CASE WHEN in_position AND buy_price = 0.01 THEN 'entry_lost' END]) AS finding,
        account_id, symbol, ts
    FROM (SELECT *, CASE WHEN buy_price > 0 THEN (buy_price - current_price) / buy_price END AS loss
          FROM ({_LOG})))
WHERE finding IS NOT NULL
"""

CALIBRATION = f"""
WITH bars AS ({NUMBERED_BARS}), forecasts AS MATERIALIZED (
    SELECT l.*, now.n + horizon AS deciding
    FROM (SELECT * FROM ({_LOG})
          WHERE ts IS NOT NULL AND current_price IS NOT NULL AND horizon >= 1
              AND buy_probability BETWEEN 0 AND 1) l
        ASOF JOIN bars now ON now.symbol = l.symbol AND timezone('UTC', l.ts) >= now.ts
), judged AS (
    SELECT f.symbol, buy_probability, least(floor(10 * buy_probability), 9)::INTEGER AS bucket,
        (later.close > current_price * (1 + margin))::INTEGER AS outcome
    FROM forecasts f JOIN bars later ON later.symbol = f.symbol AND later.n = deciding
)
SELECT symbol, bucket, count(*) AS n_rows, sum(outcome)::BIGINT AS n_positive,
    avg(outcome) AS hit_rate, avg(buy_probability) AS mean_probability,
    avg((buy_probability - outcome) ** 2) AS brier
FROM judged GROUP BY symbol, bucket
"""

WEIGHT_SUMMARY = f"""
SELECT symbol, feature, feature_no, count(*) AS n_rows, avg(w) AS mean_weight,
    min(w) AS min_weight, max(w) AS max_weight, avg(abs(w)) AS mean_abs_weight,
    count(*) FILTER (w > 0) AS n_positive, count(*) FILTER (w < 0) AS n_negative
FROM (SELECT symbol, unnest(weights) AS w, unnest({FEATURE_NAMES}) AS feature,
          unnest(range(1, 17))::INTEGER AS feature_no
      FROM ({_LOG}) WHERE len(weights) = 16)
GROUP BY symbol, feature, feature_no
"""

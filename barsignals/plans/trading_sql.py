"""Queries on holdings, decisions and orders in DuckDB SQL."""

from barsignals.plans.bars_sql import CLEAN_BARS, VALID_RECORDS, VALID_TICKS, number
from barsignals.plans.scoring_sql import CURRENT_MODELS, SCORED_FEATURES, to_cents_expr

_POLLS = "SELECT DISTINCT * FROM bot_polls"

_ENTRIES = f"""
SELECT snapshot_id, entry_no, account_id, ts, p.currency.code AS code,
    coalesce({number("p.quantity")}, 0) AS quantity,
    coalesce({number("p.quantity_available")}, 0) AS quantity_available,
    CASE WHEN isfinite(p.entry_price) AND p.entry_price > 0 THEN p.entry_price END AS entry_price,
    {number("p.cost_bases[1].direct_cost_basis")} AS cost
FROM (SELECT *, unnest(positions) AS p, generate_subscripts(positions, 1)::INTEGER AS entry_no
      FROM position_snapshots)
"""

_HOLDINGS = f"""
SELECT * RENAME (code AS symbol) FROM ({_ENTRIES}) WHERE code IS NOT NULL AND quantity > 0
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY snapshot_id, code)
"""

_SNAPSHOTS = """
SELECT snapshot_id, account_id, ts, lead(ts) OVER w AS until, row_number() OVER w AS n
FROM position_snapshots WHERE positions IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY ts, snapshot_id)
"""

_FUNDS = f"""
SELECT *, lead(ts) OVER (PARTITION BY account_id ORDER BY ts, profile_id) AS until
FROM (SELECT *, {number("crypto_buying_power")} AS buying_power FROM account_snapshots)
WHERE buying_power IS NOT NULL
"""

POSITION_ENTRIES = f"SELECT * EXCLUDE (cost) FROM ({_ENTRIES})"

CURRENT_FUNDS = f"""
SELECT account_id, profile_id, ts, buying_power, buying_power * 0.1 AS buy_amount, n_unreadable
FROM (SELECT account_id, count(*) - count({number("crypto_buying_power")}) AS n_unreadable
      FROM account_snapshots GROUP BY account_id)
    LEFT JOIN (SELECT * FROM ({_FUNDS}) WHERE until IS NULL) USING (account_id)
"""

HELD_SYMBOLS = f"""
SELECT b.account_id, b.symbol, s.snapshot_id, quantity IS NOT NULL AS held, quantity, entry_price
FROM (SELECT DISTINCT account_id, symbol FROM bot_polls) b
    LEFT JOIN ({_SNAPSHOTS}) s ON s.account_id = b.account_id AND until IS NULL
    LEFT JOIN ({_HOLDINGS}) h ON h.snapshot_id = s.snapshot_id AND h.symbol = b.symbol
"""

POSITIONS_AT_POLLS = f"""
SELECT poll_id, p.account_id, p.symbol, p.ts, s.snapshot_id, quantity IS NOT NULL AS held,
    quantity, entry_price, profile_id, buying_power
FROM ({_POLLS}) p
    LEFT JOIN ({_SNAPSHOTS}) s ON s.account_id = p.account_id
        AND s.ts <= p.ts AND p.ts < coalesce(s.until, 'infinity')
    LEFT JOIN ({_HOLDINGS}) h ON h.snapshot_id = s.snapshot_id AND h.symbol = p.symbol
    LEFT JOIN ({_FUNDS}) f ON f.account_id = p.account_id
        AND f.ts <= p.ts AND p.ts < coalesce(f.until, 'infinity')
"""

RECOVERED_ENTRY_PRICES = f"""
SELECT snapshot_id, symbol, account_id, ts, coalesce(reported, derived) AS entry_price,
    CASE WHEN reported IS NOT NULL THEN 'reported' WHEN derived IS NOT NULL THEN 'cost_basis'
         ELSE 'unknown' END AS origin
FROM (SELECT * RENAME (entry_price AS reported),
          CASE WHEN cost > 0 AND quantity_available > 0 THEN cost / quantity_available END
              AS derived
      FROM ({_HOLDINGS}))
"""

HOLDING_EPISODES = f"""
SELECT account_id, symbol, first(snapshot_id ORDER BY n) AS first_snapshot_id,
    min(ts) AS opened_at, max(ts) AS last_seen_at, last(until ORDER BY n) AS closed_at,
    count(*) AS n_snapshots,
    first(entry_price ORDER BY n) FILTER (entry_price IS NOT NULL) AS entry_price
FROM (SELECT *, n - row_number() OVER (PARTITION BY account_id, symbol ORDER BY n) AS island
      FROM ({_HOLDINGS}) JOIN ({_SNAPSHOTS}) USING (snapshot_id, account_id, ts))
GROUP BY account_id, symbol, island
"""

PRICES_AS_KNOWN = f"""
WITH known AS (
    SELECT poll_id, p.symbol, p.ts, r.ts AS bar_ts, r.close AS known_close
    FROM ({_POLLS}) p LEFT JOIN ({VALID_RECORDS}) r ON r.symbol = p.symbol AND fetched_at <= p.ts
    QUALIFY row_number() OVER (
        PARTITION BY poll_id ORDER BY r.ts DESC, fetched_at DESC, record_id DESC) = 1
)
SELECT k.*, b.close AS final_close, b.close <> known_close AS revised
FROM known k LEFT JOIN ({CLEAN_BARS}) b ON b.symbol = k.symbol AND b.ts = bar_ts
"""

_PRICED_POLLS = f"""
SELECT p.*, b.close AS current_price, (entry_price - b.close) / entry_price AS loss,
    coalesce(loss >= 0.05, false) AS triggered
FROM ({POSITIONS_AT_POLLS}) p ASOF JOIN ({CLEAN_BARS}) b ON b.symbol = p.symbol AND p.ts >= b.ts
"""

STOP_LOSS_CHECKS = f"""
SELECT poll_id, account_id, symbol, ts, entry_price, current_price, loss, triggered,
    entry_price IS NULL AS entry_unknown
FROM ({_PRICED_POLLS}) WHERE held
"""

DECISIONS = f"""
WITH polls AS ({_PRICED_POLLS})
SELECT poll_id, account_id, p.symbol, p.ts,
    CASE WHEN NOT held AND probability >= 0.7 THEN 'BUY' ELSE 'HOLD' END AS action,
    current_price, held, entry_price, model_id, margin_milli, horizon, probability
FROM polls p ASOF JOIN ({SCORED_FEATURES}) s ON s.symbol = p.symbol AND p.ts >= s.ts
WHERE NOT triggered
UNION ALL BY NAME
SELECT poll_id, account_id, symbol, ts, 'STOP_LOSS' AS action, current_price, held, entry_price
FROM polls WHERE triggered
"""

ORDER_INTENTS = f"""
WITH acting AS (
    SELECT d.*, quantity, buying_power
    FROM ({DECISIONS}) d JOIN ({POSITIONS_AT_POLLS}) USING (poll_id)
)
SELECT poll_id, 1 AS leg, account_id, symbol, ts, 'buy' AS side, 'market' AS order_type,
    buying_power * 0.1 AS amount, NULL::DOUBLE AS quantity, NULL::DOUBLE AS limit_price
FROM acting WHERE action = 'BUY'
UNION ALL SELECT poll_id, 2, account_id, symbol, ts, 'sell', 'limit', NULL, NULL,
    {to_cents_expr("current_price * (1 + margin_milli / 1000)")}
FROM acting WHERE action = 'BUY'
UNION ALL SELECT poll_id, 1, account_id, symbol, ts, 'sell', 'market', NULL, quantity, NULL
FROM acting WHERE action = 'STOP_LOSS'
"""

DECISIONS_BY_RUN = f"""
SELECT d.*, strftime(timezone('UTC', run_started_at), '%Y%m%d_%H%M%S') AS run_id
FROM ({DECISIONS}) d JOIN ({_POLLS}) USING (poll_id)
"""

DECISION_LOG_LINES = f"""
SELECT poll_id, account_id, d.symbol, 'trading_log_' || run_id || '.csv' AS file_name,
    strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS logged_at, action,
    '(' || (d.margin_milli / 1000) || ', ' || d.horizon || ')' AS parameters,
    '[[' || array_to_string(list_transform(coef, lambda w: printf('%.8f', w)), ' ') || ']]'
        AS model_weights,
    CASE WHEN action = 'BUY' THEN current_price ELSE coalesce(entry_price, 0.01) END AS buy_price,
    current_price, coalesce(d.margin_milli / 1000, 0) AS profit_margin,
    CASE WHEN action = 'BUY' OR action = 'HOLD' AND held THEN 'True' ELSE 'False' END
        AS in_position,
    probability AS buy_probability
FROM ({DECISIONS_BY_RUN}) d LEFT JOIN ({CURRENT_MODELS}) USING (model_id)
"""

STOP_LOSS_ALERTS = f"""
SELECT h.snapshot_id, h.symbol, h.account_id, h.quantity, entry_price, tick_id, t.ts, price
FROM ({_HOLDINGS}) h JOIN ({_SNAPSHOTS}) s ON s.snapshot_id = h.snapshot_id
    JOIN ({VALID_TICKS}) t ON t.symbol = h.symbol
        AND t.ts >= s.ts AND t.ts < coalesce(until, 'infinity')
WHERE (entry_price - price) / entry_price >= 0.05
QUALIFY row_number() OVER (PARTITION BY h.snapshot_id, h.symbol ORDER BY t.ts, tick_id) = 1
"""

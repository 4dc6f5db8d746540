"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.operators.log_format import HEADERS
from barsignals.sources.tables import SCHEMAS

# The two weeks from this date include a Monday and a North American DST transition.
START = datetime(2024, 3, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
BUSY = "BUSY"
BARS_PER_SYMBOL = {
    BUSY: 640,
    "busy": 130,
    " é/ü%=+ ": 120,
    "007": 50,
    "_x": 49,
    "FLAT": 70,
    "FALL": 90,
}
# Too long for a file name once it is percent-encoded.
LONG_SYMBOL = "長" * 30
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1,204.50",
    "1d",
    "0x1p3",
    "1e999",
    "\t5",
    "5\n",
    "٣",
]
INVALID_TIMESTAMPS = [
    None,
    "2024-02-30T00:00:00Z",
    "2024-03-01",
    "2024-03-01T24:00:00Z",
    "soon",
]


def write_rows(rows: list[tuple], table: str, path: Path) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def append_batch(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_rows(rows, table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@cache
def tables() -> dict[str, list[tuple]]:
    """Return the rows of each input table in random order, keyed by table name."""
    rng = random.Random(7)
    bars = {
        symbol: _generate_bars(rng, symbol, n_bars)
        for symbol, n_bars in BARS_PER_SYMBOL.items()
    }
    bars[LONG_SYMBOL] = _generate_bars(random.Random(8), LONG_SYMBOL, 2)
    rows_by_table = {
        "raw_bars": _generate_raw_bars(rng, bars),
        "price_ticks": _generate_ticks(rng),
        "fetch_responses": _generate_responses(rng, bars),
        "stored_models": _generate_models(rng),
        "position_snapshots": _generate_positions(rng),
        "account_snapshots": _generate_accounts(rng),
        "bot_polls": _generate_polls(rng),
        "decision_log": _generate_log(rng),
        "log_files": _generate_log_files(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(i, *row) for i, row in enumerate(rows, 1)]


def _random_hour(rng: random.Random) -> datetime:
    return START + HOUR * rng.randrange(-4, 340, 4)


def _generate_bars(rng: random.Random, symbol: str, n_bars: int) -> list[tuple]:
    ts, close, bars = START, 100.0, []
    for i in range(n_bars):
        ts += HOUR / 2 if symbol == BUSY else HOUR * rng.choice([1, 1, 1, 5])
        is_flat = symbol == "FLAT" or 290 < i < 330 or (symbol == "busy" and i > 105)
        bar_return = (
            -abs(rng.gauss(0, 0.01)) if symbol == "FALL" else rng.gauss(0, 0.015)
        )
        close = close if is_flat else round(close * (1 + bar_return), 3)
        half_range = 0 if is_flat else round(rng.random(), 3)
        volume = 0 if symbol == "FALL" else rng.randrange(50)
        bars.append((ts, close, close + half_range, close - half_range, close, volume))
    return bars


def _format_bar_fields(rng: random.Random, ts: datetime, *ohlcv: float) -> list[str]:
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 0, 120, -210])))
    formats = ["{}", "{}", " {} ", "+{}", "{:.17e}"]
    iso_ts = (
        ts.astimezone(tz)
        .isoformat()
        .replace("+00:00", rng.choice(["Z", "Z ", "+00:00"]))
    )
    return [iso_ts, *(rng.choice(formats).format(value) for value in ohlcv)]


def _generate_raw_bars(rng: random.Random, bars: dict) -> list[tuple]:
    rows = []
    for symbol, series in bars.items():
        for ts, *ohlcv in series:
            rows.append((symbol, *_format_bar_fields(rng, ts, *ohlcv), ts + HOUR))
            if ohlcv[1] > ohlcv[2] and rng.random() < 0.15:
                for delay in sorted(rng.choices([1, 1, 2, 50], k=3)):
                    revised = [*ohlcv[:3], ohlcv[3] + rng.choice([0, 0.25]), ohlcv[4]]
                    rows.append(
                        (
                            symbol,
                            *_format_bar_fields(rng, ts, *revised),
                            ts + HOUR * delay,
                        )
                    )
    corruptions = [(0, None), (0, "")] + [(1, text) for text in INVALID_TIMESTAMPS]
    for col_idx, text in corruptions + [
        (rng.randrange(2, 7), text) for text in INVALID_NUMBERS
    ]:
        row = list(rng.choice(rows))
        row[col_idx], row[-1] = text, START + HOUR * 999
        rows.append(tuple(row))
    rows.append(("ONLY BAD", "2024-03-01T00:00:00Z", "x", "1", "1", "", "1", START))
    rows.append(("ZERO", "2024-03-01T00:00:00Z", "5.", ".5", "2", "0", "-0", START))
    rows = _add_row_ids(rows)
    return rows + [rows[3]] * 150 + rows[-5:]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, count in ((BUSY, 900), ("busy", 150), (None, 2), ("", 2)):
        for _ in range(count):
            ts = START + timedelta(minutes=rng.randrange(0, 20_000, 30))
            rows.append(
                (symbol, ts, round(rng.gauss(100, 2.2), 2), rng.random(), ts + HOUR)
            )
    burst_ts = START + HOUR * 100
    rows += [(BUSY, burst_ts, rng.gauss(100, 2.2), 1.0, burst_ts) for _ in range(300)]
    rows += [
        (BUSY, START, bad_price, 1.0, START)
        for bad_price in (None, float("nan"), float("-inf"))
    ]
    rows += [(BUSY, None, 1.0, 1.0, START), (BUSY, START, 1.0, None, START)]
    rows = _add_row_ids(rows)
    return rows + rng.sample(rows, 100)


def _generate_responses(rng: random.Random, bars: dict) -> list[tuple]:
    keys = [
        "begins_at",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    ]

    def make_record(ts: datetime, *ohlcv: float) -> dict:
        return dict(zip(keys, _format_bar_fields(rng, ts, *ohlcv)))

    last_ts = bars[BUSY][-1][0]
    valid_bar = make_record(last_ts + HOUR, 100, 101, 99, 100.5, 3)
    numeric_bar = valid_bar | {
        "close_price": 100.25,
        "volume": 7,
        "note": 'a "quoted" \\',
    }
    invalid_bars = [
        None,
        5,
        [valid_bar],
        json.dumps(valid_bar),
        {"BEGINS_AT": valid_bar["begins_at"]},
    ]
    invalid_bars += [
        valid_bar | {"volume": value} for value in (None, True, "NaN", {"a": 1})
    ]
    flat_bars = [make_record(ts, 90, 90, 90, 90, 1) for ts, *_ in bars[BUSY][560:590]]
    valid_body = json.dumps([valid_bar])
    late_ts = START + HOUR * 900
    responses = [
        (BUSY, late_ts, [valid_bar, *invalid_bars, numeric_bar]),
        (BUSY, late_ts, [valid_bar, *flat_bars]),
        (BUSY, START, [make_record(ts, 1, 1, 1, 1, 1) for ts, *_ in bars[BUSY][:5]]),
        ("busy", late_ts, [make_record(*bar) for bar in bars["busy"][-9:]]),
        ("_x", late_ts, [make_record(START - HOUR, 100, 101, 99, 100, 1)]),
        (
            "FLAT",
            bars["FLAT"][60][0] + HOUR,
            [make_record(bars["FLAT"][60][0], 1, 120, 80, 99, 1)],
        ),
        ("NEW", late_ts, [valid_bar]),
        ("", late_ts, [valid_bar]),
        (BUSY, late_ts, []),
    ]
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        "null",
    ]
    invalid_bodies += [
        json.dumps(valid_bar),
        "<html>down</html>",
        f"{valid_body},{valid_body}",
    ]
    rows = [
        (symbol, fetched_at, json.dumps(payload))
        for symbol, fetched_at, payload in responses
    ]
    return _add_row_ids(rows + [("007", late_ts, body) for body in invalid_bodies])


def _generate_models(rng: random.Random) -> list[tuple]:
    mean = [100.0] * 4 + [50, 50, 0, 0, 100, 100, 50, 1, 0, -50, 0, 0]
    scale = [9.0] * 4 + [12, 9, 1, 1, 9, 9, 30, 1, 100, 30, 300, 4]

    def make_model_row(symbol: str, ts: datetime, **overrides) -> tuple:
        coef = [round(rng.gauss(0, 0.4), 6) for _ in mean]
        model = {
            "horizon": rng.randrange(3, 40),
            "mean": mean,
            "scale": scale,
            "coef": coef,
        }
        return (
            symbol,
            ts,
            rng.randrange(20, 40),
            *(model | {"b": 0.3} | overrides).values(),
        )

    rows = [
        make_model_row(symbol, _random_hour(rng))
        for symbol in [*list(BARS_PER_SYMBOL)[:-1], "NO BARS"] * 3
    ]
    rows += [make_model_row(BUSY, START + HOUR * 100) for _ in range(3)]
    late_ts = START + HOUR * 500
    rows += [
        make_model_row("007", late_ts, coef=[0.0] * 16, b=0.0),
        make_model_row("busy", late_ts, horizon=45),
    ]
    rows.append(make_model_row("NO BARS", late_ts, coef=[1.0, -1.0] * 8))
    invalid_params = [
        {"coef": None},
        {"coef": [0.1] * 12},
        {"mean": [None, *mean[1:]]},
        {"horizon": 0},
    ]
    invalid_params += [{"scale": [0.0, *scale[1:]]}, {"b": float("nan")}, {"b": None}]
    return _add_row_ids(
        rows
        + [
            make_model_row(s, late_ts, **params)
            for params in invalid_params
            for s in (BUSY, "FALL")
        ]
    )


def _generate_positions(rng: random.Random) -> list[tuple]:
    def make_position() -> dict | None:
        code = rng.choice([BUSY, BUSY, BUSY, "busy", "FALL", None])
        fields = {
            "currency": rng.choice([{"code": code}] * 9 + [None]),
            "quantity": rng.choice(["2", " 1.5 ", "3", "4", "0", "-1", "many", None]),
            "quantity_available": rng.choice(["2", "0", None]),
            "entry_price": rng.choice(
                [100.0, 101.5, 104.0, 130.0, 0.0, float("nan"), None]
            ),
            "cost_bases": rng.choice(
                [[{"direct_cost_basis": "210"}, None], [None], [], None]
            ),
        }
        return rng.choice([fields] * 9 + [None])

    def make_snapshot() -> list | None:
        return rng.choice(
            [[make_position() for _ in range(rng.randrange(5))]] * 9 + [None]
        )

    rows = [
        (rng.choice([1, 1, 2, 3]), _random_hour(rng), make_snapshot())
        for _ in range(90)
    ]
    rows += [(1, START + HOUR * 100, make_snapshot()) for _ in range(130)]
    return _add_row_ids([*rows, (4, START, None)])


def _generate_accounts(rng: random.Random) -> list[tuple]:
    amounts = ["1000", " 250.5", "0", "-3", "n/a", None]
    rows = [
        (rng.choice([1, 2]), _random_hour(rng), rng.choice(amounts)) for _ in range(60)
    ]
    return _add_row_ids([*rows, (3, START, "NaN")])


def _generate_polls(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(60):
        bot_key = rng.choice([1, 1, 2, 3, 4, 5]), rng.choice(
            [BUSY] * 5 + [*BARS_PER_SYMBOL, "NO BARS"]
        )
        started_at = _random_hour(rng)
        rows += [
            (*bot_key, started_at, started_at + timedelta(minutes=40 * n))
            for n in range(4)
        ]
    burst_ts = START + HOUR * 220
    rows += [
        (1, BUSY, burst_ts + timedelta(microseconds=n % 2), burst_ts)
        for n in range(120)
    ]
    rows.append((1, LONG_SYMBOL, START, burst_ts))
    rows = _add_row_ids(rows)
    return rows + rng.sample(rows, 30)


def _generate_log_line(rng: random.Random, ts: datetime) -> list[str | None]:
    weights = " ".join(rng.choice(["0.", "-0.25 ", " 2e-05"]) for _ in range(16))
    line = [
        f"{ts:%Y-%m-%d %H:%M:%S}",
        rng.choice(["HOLD"] * 5 + ["BUY", "STOP_LOSS"]),
        rng.choice(
            ["(0.025, 12)"] * 5 + ["(0.02,3)", " ( .03 , 007 ) ", "(0.02, 999999999)"]
        ),
        rng.choice([f"[[{' 0.5' * 16}]]", f"[[{weights}]]"]),
        rng.choice(["0.01", "100", "104", "0"]),
        rng.choice(["100", str(round(rng.gauss(100, 1.6), 2))]),
        rng.choice(["0.025", "0.039"]),
        rng.choice(["True", "True", "False", " false", "TRUE"]),
        rng.choice(["0.7", "0.7", "1", "0.29", "1.5"]),
    ]
    malformed_values = [
        ["2024-02-30 00:00:00", "2024-03-01T00:00:00", "Timestamp"],
        ["buy", " HOLD"],
        ["(0.02,", "(0.02, -3)", "(1e999, 3)", "(0.02, 1234567890)"],
        ["[[]]", "[[0.1 0.2", "[[0.1 nan]]", "[[1e999]]", " [[1 2]] ", "[[[1]]]"],
        *[["nan", "n/a", "-1"]] * 3,
        ["?"],
        ["nan"],
    ]
    for col_idx, choices in enumerate(malformed_values):
        if rng.random() < 0.04:
            line[col_idx] = rng.choice([*choices, None])
    return line


def _generate_log(rng: random.Random) -> list[tuple]:
    rows = []
    for bot_key, count in (
        ((1, BUSY), 500),
        ((1, "busy"), 60),
        ((2, BUSY), 40),
        ((2, "NO BARS"), 1),
    ):
        ts = START
        for n in range(count):
            gap_seconds = rng.choice([0, 40, 41, 600] * 8 + [36_000, 36_001])
            ts += timedelta(seconds=0 if 100 < n < 250 else gap_seconds)
            run_id = n // 50 + rng.choice([0, 0, 1])
            file_name = (
                f"trading_log_20240301_{run_id:06d}.csv" if run_id != 1 else "old é.csv"
            )
            rows.append((*bot_key, file_name, *_generate_log_line(rng, ts)))
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    for minutes in (-45, 0, 45, 645):
        rows.append(
            (
                3,
                BUSY,
                "a.csv",
                *_generate_log_line(rng, dst_gap_ts + timedelta(minutes=minutes)),
            )
        )
    return _add_row_ids(rng.sample(rows, len(rows)))


def _generate_log_files(rng: random.Random) -> list[tuple]:
    header = list(HEADERS.values())

    def make_csv(col_indices: list[int], line_sep: str) -> str:
        lines = [header] + [
            _generate_log_line(rng, _random_hour(rng)) for _ in range(8)
        ]
        cells = [
            [line[col_idx] or "" for col_idx in col_indices]
            for line in [*lines, lines[-1]]
        ]
        return line_sep.join(
            ",".join(f'"{c}"' if "," in c else c for c in line) for line in cells
        )

    default_order = list(range(9))
    irregular_quotes_csv = (
        '"Action",Note,Timestamp\n"say ""hi"", ok",x\n"open,to the end\n,,,,\n \n""\n'
    )
    files = [
        ("a.csv", make_csv(default_order, "\r\n") + "\r\n"),
        ("a.csv", "\n\n" + make_csv(default_order[::-1], "\n\n")),
        ("_b é+%20:*.csv", make_csv([0, 1, 1, 5], "\r")),
        (".csv", make_csv(default_order, "\n")[:-70]),
        ("quotes.csv", irregular_quotes_csv),
        ("header.csv", ",".join(header)),
        ("empty.csv", ""),
        ("marked.csv", "\ufeff" + make_csv(default_order, "\n")),
        *(
            (LONG_SYMBOL + suffix, make_csv(default_order, "\n"))
            for suffix in (".csv", ".txt")
        ),
        *(
            (name, make_csv(default_order, "\n"))
            for name in ("a.CSV", "a.txt", "a.csv.bak", "")
        ),
    ]
    symbols = (BUSY, " é/ü%=+ ", "", "..", LONG_SYMBOL * 20)
    return _add_row_ids([(1, symbol, *file) for symbol in symbols for file in files])

"""Test that streaming jobs match batch results across micro-batches and crash recovery."""

from collections.abc import Callable
from pathlib import Path

import pytest
from barsignals.operators.bars import get_recent_bars
from barsignals.sources.tables import stream_table
from barsignals.streaming import watermarked
from barsignals.streaming.alerts import StopLossAlerts, union_holdings_and_ticks
from tests import awkward
from tests.awkward import append_batch
from tests.compare import assert_same_table, run_duckdb_sql
from tests.crash import crash_at_commit
from tests.rows import collect_tuples
from tests.side_by_side import run_cases_concurrently


def run_and_check_stream(
    spark,
    folder: Path,
    job_factory: Callable,
    streamed_tables: list[str],
    crash_table: str,
    sql: str,
):
    """Feed the shuffled tables in three batches, restarting the job and checking each result."""

    def catch_up():
        streams = [stream_table(spark, str(folder), table) for table in streamed_tables]
        stream = union_holdings_and_ticks(*streams) if len(streams) > 1 else streams[0]
        return job_factory(spark, str(folder / "out")).catch_up(stream)

    for table in awkward.tables().keys() - streamed_tables:
        append_batch(folder, table, awkward.tables()[table])
    for batch_index in range(3):
        for table in streamed_tables:
            append_batch(folder, table, awkward.tables()[table][batch_index::3])
        if batch_index == 1:
            with crash_at_commit(folder / "out" / crash_table):
                catch_up()
        assert_same_table(catch_up(), run_duckdb_sql(sql, folder))


@pytest.fixture(scope="module")
def followed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_scenario(scenario):
        run_and_check_stream(spark, root / scenario[0].__name__, *scenario)

    yield from run_cases_concurrently(request, "scenario", run_scenario)


def test_late_rows_update_and_retract_alert(spark, tmp_path):
    def at_hour(n: int):
        return awkward.START + n * awkward.HOUR

    def process_batch(snapshots: list[tuple], ticks: list[tuple]) -> list[int]:
        append_batch(tmp_path, "position_snapshots", snapshots)
        append_batch(
            tmp_path,
            "price_ticks",
            [(n, "A", at_hour(n), price, 1.0, at_hour(999)) for n, price in ticks],
        )
        tables = ("position_snapshots", "price_ticks")
        events = union_holdings_and_ticks(
            *(stream_table(spark, str(tmp_path), t) for t in tables)
        )
        alerts = StopLossAlerts(spark, str(tmp_path / "out")).catch_up(events)
        return [alert.tick_id for alert in alerts.collect()]

    holdings = [{"currency": {"code": "A"}, "quantity": "1", "entry_price": 100.0}]
    assert process_batch([], [(90, 95.0), (20, 95.01), (1, 50.0)]) == []
    assert process_batch([(1, 1, at_hour(10), holdings)], []) == [90]
    assert process_batch([(2, 1, at_hour(30), None)], [(60, 90.0)]) == [60]
    assert process_batch([(3, 1, at_hour(60), [])], []) == []


def test_closed_bars_wait_for_watermark_and_quarantine_rejected_ticks(spark, tmp_path):
    def process_batch(*ticks: tuple[int, float, float, float]) -> list[tuple]:
        start, hour = awkward.START, awkward.HOUR
        rows = [
            (
                tick_id,
                "A",
                start + event_hour * hour,
                price,
                1.0,
                start + arrival_hour * hour,
            )
            for tick_id, event_hour, arrival_hour, price in ticks
        ]
        append_batch(tmp_path, "price_ticks", rows)
        stream = stream_table(spark, str(tmp_path), "price_ticks")
        closed_bars = watermarked.append_closed_bars(
            stream, str(tmp_path / "out"), 2 * 3600
        )
        return collect_tuples(
            closed_bars, "ts", "hour(ts)", "open", "high", "low", "close", "n_ticks"
        )

    early_tick = (1, 0.5, 0.5, 10.0)
    future_tick = (8, 900, 1, 5.0)
    assert (
        process_batch(
            early_tick, (2, 0.75, 1, 12.0), future_tick, (3, 2.25, 2.25, 20.0)
        )
        == []
    )
    first_bars = [(0, 11, 12, 10, 12, 3)]
    assert (
        process_batch(early_tick, (4, 0.3, 2.25, 11.0), (5, 3.5, 3.5, 30.0))
        == first_bars
    )
    assert process_batch((6, 0.9, 5, 99.0), (7, 5.5, 5.5, 1.0)) == [
        *first_bars,
        (2, 20, 20, 20, 20, 1),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/set_aside"))
    assert collect_tuples(quarantined_df, "tick_id", "tick_id", "reason") == [
        (6, "too late"),
        (8, "dated after its arrival"),
    ]

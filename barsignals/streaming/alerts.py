"""Stop-loss alerts from streams of holdings and trades."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.sql import aggregate, max_row_per_key, with_columns
from barsignals.functions.times import DAY, period_index
from barsignals.operators import holdings
from barsignals.operators.joins import join_lookup
from barsignals.session import checkpoint
from barsignals.settings import TradingRules
from barsignals.sources.cells import Batch, Cells
from barsignals.sources.stored_table import StoredTable
from barsignals.sources.tables import run_concurrently
from barsignals.streaming.bars import TickStore
from barsignals.streaming.job import StreamJob

_ALERT_KEY = ["snapshot_id", "symbol"]
_NO_EXPIRY_COLUMNS = ["timestamp(NULL) AS until", "timestamp(NULL) AS first_until"]
_EARLIEST_TICK_ORDER = ["-unix_micros(ts)", "~tick_id"]


def union_holdings_and_ticks(snapshots: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union the snapshot and tick streams so they share batch IDs and a checkpoint."""
    return snapshots.selectExpr("struct(*) AS snapshot").unionByName(
        ticks.selectExpr("struct(*) AS tick"), allowMissingColumns=True
    )


class StopLossAlerts(StreamJob):
    """Track the first tick that triggers each holding's stop loss while its snapshot is valid.

    New holdings are checked against stored ticks, and existing holdings against new ticks.
    A late tick can move an alert earlier. A late snapshot can retract an alert by shortening
    the previous snapshot's validity interval.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: TradingRules = TradingRules()
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.ticks = TickStore(spark, f"{output}/ticks")
        self.alerts = StoredTable(
            spark, f"{output}/alerts", _ALERT_KEY, "since", "symbol"
        )
        # Superseded snapshots are partitioned by their initial expiry. An expiry can only move
        # earlier, so a batch can prune snapshots that expired before its earliest event.
        self.newest = StoredTable(spark, f"{output}/newest_snapshots", ["account_id"])
        self.replaced = StoredTable(
            spark, f"{output}/replaced_snapshots", ["snapshot_id"], time="first_until"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.batch >= batch_id:
            return
        events = Batch.of(batch_df, "coalesce(snapshot.ts, tick.ts)", key=None)
        parsed_snapshots = holdings.with_holdings(events.rows.select("snapshot.*"))
        new_snapshots = checkpoint(
            parsed_snapshots.selectExpr(
                *holdings.SNAPSHOT_KEY, "holdings", *_NO_EXPIRY_COLUMNS
            )
        )
        existing_snapshots = self.newest.read(
            before=batch_id, like=new_snapshots
        ).unionByName(
            self.replaced.read(
                events.cells.onwards(), before=batch_id, like=new_snapshots
            )
        )
        new_ticks, upserted_snapshots = run_concurrently(
            self.spark,
            lambda: self.ticks.add(events.rows.select("tick.*"), batch_id),
            lambda: self._store_snapshots(new_snapshots, existing_snapshots, batch_id),
        )
        positions = holdings.stop_watches(upserted_snapshots)
        ticks = new_ticks
        if self.alerts.batch >= 0:
            unchanged_positions = holdings.stop_watches(
                existing_snapshots.join(upserted_snapshots, "snapshot_id", "left_anti")
            )
            positions = positions.unionByName(
                _filter_overlapping_watches(unchanged_positions, new_ticks)
            )
            new_positions = holdings.stop_watches(
                upserted_snapshots.join(new_snapshots, "snapshot_id", "left_semi")
            )
            ticks = ticks.unionByName(
                self._stored_ticks_during(new_positions, batch_id)
            )
        self._update_alerts(positions, ticks, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("since", "until")

    def _store_snapshots(
        self, new_snapshots: DataFrame, existing_snapshots: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert and return the new snapshots and any existing ones whose expiry may change."""
        bounds = aggregate(new_snapshots, ["account_id"], earliest="min(ts)")
        account_snapshots = join_lookup(existing_snapshots, bounds, ["account_id"])
        affected_snapshots = account_snapshots.filter(
            "until IS NULL OR until >= earliest"
        ).drop("earliest")
        with_expiry_df = holdings.with_expiry(
            new_snapshots.unionByName(affected_snapshots)
        )
        upserted_snapshots = checkpoint(
            with_columns(with_expiry_df, first_until="coalesce(first_until, until)")
        )
        self.newest.write(upserted_snapshots.filter("until IS NULL"), batch_id)
        self.replaced.write(upserted_snapshots.filter("until IS NOT NULL"), batch_id)
        return upserted_snapshots

    def _stored_ticks_during(self, positions: DataFrame, batch_id: int) -> DataFrame:
        """Read ticks from earlier batches for the symbols and days that the positions cover."""
        days_expr = f"explode(sequence({period_index('since', DAY)}, {period_index('until', DAY)})) AS day"
        bounded_batch = Batch.of(
            positions.selectExpr("symbol", days_expr), f"timestamp_seconds(day * {DAY})"
        )
        open_ended_batch = Batch.of(
            positions.select("symbol", "since", "until"), "nvl2(until, NULL, since)"
        )
        cells = Cells(
            bounded_batch.cells.ranges + open_ended_batch.cells.onwards().ranges,
            "symbol",
        )
        return self.ticks.read_for(open_ended_batch, ["symbol"], cells, before=batch_id)

    def _update_alerts(
        self, positions: DataFrame, ticks: DataFrame, batch_id: int
    ) -> None:
        position_batch = Batch.of(positions, "since")
        new_alerts = holdings.stop_loss_alerts(position_batch.rows, ticks, self.rules)
        if self.alerts.batch < 0:
            self.alerts.write(new_alerts, batch_id)
            return
        stored_alerts = self.alerts.read_for(position_batch, _ALERT_KEY)
        trigger_ticks = stored_alerts.select(*_ALERT_KEY, "tick_id", "ts", "price")
        existing_alerts = checkpoint(
            position_batch.rows.join(trigger_ticks, _ALERT_KEY)
        )
        candidates = new_alerts.unionByName(
            existing_alerts.filter("until IS NULL OR ts < until")
        )
        earliest_alerts = checkpoint(
            max_row_per_key(candidates, _ALERT_KEY, _EARLIEST_TICK_ORDER)
        )
        self.alerts.write(
            earliest_alerts,
            batch_id,
            deleted=existing_alerts.join(earliest_alerts, _ALERT_KEY, "left_anti"),
        )


def _filter_overlapping_watches(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Keep positions whose validity interval overlaps the time range of their symbol's ticks."""
    bounds = aggregate(ticks, ["symbol"], earliest="min(ts)", latest="max(ts)")
    overlap_condition = "since <= latest AND (until IS NULL OR until > earliest)"
    joined_df = join_lookup(positions, bounds, ["symbol"])
    return joined_df.filter(overlap_condition).drop("earliest", "latest")

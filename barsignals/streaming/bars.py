"""Incrementally update bars, features and models from ticks, broker responses or raw records."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.sql import with_columns
from barsignals.functions.times import DAY
from barsignals.jobs import ingest
from barsignals.operators import bars, search
from barsignals.operators.bars import BAR_KEY
from barsignals.settings import LOOKBACK_DAYS, LabelGrid
from barsignals.sources.bar_store import BarStore, FeatureStore
from barsignals.sources.cells import Batch
from barsignals.sources.stored_table import StoredTable
from barsignals.streaming.job import StreamJob


class TickStore(StoredTable):
    """A table of all valid ticks received, deduplicated by ``tick_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, time="ts", bucket_by="symbol")

    def add(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Store and return a batch's new ticks. Duplicates share the original tick's partition."""
        valid_ticks = Batch.of(bars.clean_ticks(ticks))
        existing_ticks = self.read_for(valid_ticks, ["tick_id"], before=batch_id)
        new_ticks = valid_ticks.rows.join(existing_ticks, "tick_id", "left_anti")
        self.write(with_columns(new_ticks, batch=f"{batch_id}L"), batch_id)
        return self.read_recent(batch_id - 1).filter(f"batch = {batch_id}")


class TickBarAggregator(StreamJob):
    """Aggregate a tick stream into bars, updating existing bars when late ticks arrive."""

    def __init__(self, spark: SparkSession, output: str, interval: str = "hour"):
        super().__init__(spark, output)
        self.interval = interval
        self.ticks = TickStore(spark, f"{output}/ticks")
        self.bars = StoredTable(
            spark, f"{output}/bars", BAR_KEY, time="ts", bucket_by="symbol"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_bars = bars.ticks_to_partial_bars(
            self.ticks.add(batch_df, batch_id), self.interval
        )
        new_bars = Batch.of(bars.merge_partial_bars(partial_bars))
        existing_bars = self.bars.read_for(new_bars, BAR_KEY, before=batch_id)
        self.bars.write(
            bars.merge_partial_bars(new_bars.rows.unionByName(existing_bars)), batch_id
        )

    def result(self) -> DataFrame:
        return self.bars.read().drop("first_tick", "last_tick")


class ResponseBarUpserter(StreamJob):
    """Upsert the latest version of each bar from a stream of broker responses."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.bars = BarStore(spark, f"{output}/bars")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bars.merge(
            ingest.load_responses(batch_df, self.batch_folder(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(*ingest.BAR_COLUMNS, "response_id")


class FeatureUpdater(StreamJob):
    """Update features from a raw record stream, recomputing rows after a late or revised bar."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.bars = BarStore(spark, f"{output}/bars")
        self.features = FeatureStore(spark, f"{output}/features")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest.merge_records(self.bars, batch_df, self.batch_folder(batch_id), batch_id)
        self.features.refresh(self.bars)

    def result(self) -> DataFrame:
        return self.features.read()


class ModelRetrainer(StreamJob):
    """Rerun the grid search and refit a symbol's best model when its lookback window changes."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grid: LabelGrid = LabelGrid(),
        span_days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, output)
        self.grid = grid
        self.span_days = span_days
        self.bars = BarStore(spark, f"{output}/bars")
        self.models = StoredTable(spark, f"{output}/models", ["symbol"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest.merge_records(self.bars, batch_df, self.batch_folder(batch_id), batch_id)
        last_trained_batch_id = self.models.batch
        changed_windows = Batch.of(
            self._changed_spans(last_trained_batch_id), "span_start"
        )
        if not changed_windows.size and last_trained_batch_id >= 0:
            return
        stored_bars = self.bars.read_for(
            changed_windows, ["symbol"], changed_windows.cells.onwards()
        )
        recent_bars = changed_windows.lookup(["symbol"], "span_start").join(stored_bars)
        grid_search = search.GridSearch.of_bars(
            recent_bars.filter("ts > span_start"), search.LIVE, self.grid
        )
        self.models.write(grid_search.refit_best().drop("current_price"), batch_id)

    def result(self) -> DataFrame:
        return self.models.read()

    def _changed_spans(self, batch_id: int) -> DataFrame:
        """Return symbols with changes in their lookback window, and each window's exclusive start."""
        changes = self.bars.changes_after(batch_id)
        existing_models = self.models.read(
            like=with_columns(changes, as_of="last_change")
        )
        window_end_expr = "unix_seconds(greatest(as_of, last_change))"
        lookback_windows = with_columns(
            changes.join(existing_models.select("symbol", "as_of"), "symbol", "left"),
            span_start=f"timestamp_seconds({window_end_expr} - {self.span_days * DAY})",
        )
        return lookback_windows.filter("last_change > span_start").select(
            "symbol", "span_start"
        )

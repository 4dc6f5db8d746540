"""Append-only bars from a watermarked window aggregation, for consumers that cannot handle updates.

Unlike :class:`bars.TickBarAggregator`, this waits a fixed time for late ticks, emits each bar once
and then evicts it, so the streaming state stays bounded.

Lateness is based on each tick's ``received_at``, so it is independent of batch boundaries. Ticks
that arrive too late, or are timestamped after their arrival and would advance the watermark too
far, are quarantined in the ``set_aside`` table. As long as files land in arrival order, no accepted
tick can fall behind the watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsignals.functions.sql import aggregate, with_columns
from barsignals.functions.times import DAY
from barsignals.operators.bars import IS_VALID_TICK, OHLCV


def append_closed_bars(
    ticks: DataFrame,
    output: str,
    lateness_seconds: int = 3 * DAY,
    window_duration: str = "1 hour",
) -> DataFrame:
    """Process all available ticks into ``<output>/bars`` exactly once and return all stored bars.

    A bar is finalized once its end is ``lateness_seconds`` behind the latest tick. To avoid silent
    data loss, raise ``RuntimeError`` if out-of-order files cause the watermark to drop ticks.
    """
    delay_expr = "unix_micros(received_at) - unix_micros(ts)"
    validated_df = with_columns(
        ticks,
        reason=f"""CASE WHEN ({IS_VALID_TICK}) IS NOT TRUE THEN 'invalid'
            WHEN {delay_expr} < 0 THEN 'dated after its arrival'
            WHEN {delay_expr} >= {lateness_seconds * 1_000_000}L THEN 'too late' END""",
    )
    accepted_ticks = validated_df.filter("reason IS NULL").withWatermark(
        "ts", f"{lateness_seconds} seconds"
    )
    bars = aggregate(
        accepted_ticks.dropDuplicates(["tick_id", "ts"]),
        ["symbol", f"window(ts, '{window_duration}') AS period"],
        open="min_by(price, struct(ts, tick_id))",
        high="max(price)",
        low="min(price)",
        close="max_by(price, struct(ts, tick_id))",
        volume="sum(quantity)",
        n_ticks="count(*)",
    ).selectExpr("symbol", "period.start AS ts", *OHLCV, "n_ticks")

    _write_append_stream(validated_df.filter("reason IS NOT NULL"), output, "set_aside")
    recent_progress = _write_append_stream(bars, output, "bars").recentProgress
    state_operators = (
        op for progress in recent_progress for op in progress.stateOperators
    )
    if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        raise RuntimeError(
            f"{num_dropped} trades landed out of order and are in no bar of {output}"
        )
    return ticks.sparkSession.read.schema(bars.schema).parquet(f"{output}/bars")


def _write_append_stream(
    stream_df: DataFrame, output: str, table_name: str
) -> StreamingQuery:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output}/offsets/{table_name}"
    )
    query = writer.trigger(availableNow=True).start(f"{output}/{table_name}", "parquet")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query

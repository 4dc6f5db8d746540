"""Jobs that archive and analyse the bots' log files."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions import text
from barsignals.functions.sql import with_columns
from barsignals.operators import log_format, log_reports, log_segments
from barsignals.settings import BOT_KEY, SEGMENT_GAP_SECONDS
from barsignals.sources.log_folder import FILE, read_log_folder, split_log_files
from barsignals.sources.stored_table import StoredTable
from barsignals.sources.tables import write_table, write_tables


def analyse_logs(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    gap_seconds: int = SEGMENT_GAP_SECONDS,
) -> DataFrame:
    """Read all log files into one segmented timeline of price and probability per bot.

    Writes and returns ``timeline``, globally sorted by bot and timestamp. Also writes
    ``buy_points``, and sends lines without a valid timestamp to ``quarantine``.
    """
    lines = read_log_folder(spark, log_dir)
    timeline = log_segments.with_segment(
        log_format.decode(lines), gap_seconds
    ).selectExpr(
        *BOT_KEY,
        "file_name",
        "ts",
        "segment",
        "action",
        "current_price",
        "buy_probability",
        "in_position",
        "action <=> 'BUY' AS is_buy",
    )
    timeline = write_table(timeline.orderBy(*BOT_KEY, "ts"), f"{output_dir}/timeline")
    write_tables(
        output_dir,
        buy_points=log_reports.buy_actions(timeline).select(
            *BOT_KEY, "segment", "ts", "current_price"
        ),
        quarantine=lines.filter(f"{text.parse_timestamp_ntz('logged_at')} IS NULL"),
    )
    return timeline


def archive_logs(
    archived_lines: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Append lines from files not yet loaded to the ``archive`` table, and return the table.

    The first run seeds the archive with ``archived_lines``. Lines are not deduplicated.
    """
    table = StoredTable(files.sparkSession, f"{output_dir}/archive")
    columns = ["origin", *FILE, *log_format.FIELDS]
    seed_lines = with_columns(
        archived_lines, origin="'archive'", file_id="bigint(NULL)"
    )
    table.write(seed_lines.select(columns), batch=0)
    loaded_file_ids = (
        table.read().filter("origin = 'file'").select("file_id").distinct()
    )
    new_lines = split_log_files(files.join(loaded_file_ids, "file_id", "left_anti"))
    table.write(with_columns(new_lines, origin="'file'").select(columns))
    return table.read().drop("file_id")

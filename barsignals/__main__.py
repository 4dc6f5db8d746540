"""Run a job or a query from the command line: ``python -m barsignals --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs import ingest, logs, trading, training
from barsignals.operators import search
from barsignals.operators.retraining import Retrainer
from barsignals.plans import catalog, inputs
from barsignals.session import build_session
from barsignals.settings import (
    HORIZON,
    MARGIN,
    SEGMENT_GAP_SECONDS,
    LOOKBACK_DAYS,
    LabelGrid,
    TradingRules,
)
from barsignals.sources.bar_store import BarStore
from barsignals.sources.tables import read_table, stream_table, write_table
from barsignals.streaming.alerts import StopLossAlerts, union_holdings_and_ticks
from barsignals.streaming.bars import (
    ResponseBarUpserter,
    TickBarAggregator,
    FeatureUpdater,
    ModelRetrainer,
)
from barsignals.streaming.job import StreamJob
from barsignals.streaming.logs import DecisionLog, LogSessions
from barsignals.streaming.trader import Trader

_STREAMS = (
    "ticks responses features retrain stop-loss decisions sessions trader".split()
)


def _parse_int_range(text: str) -> tuple[int, ...]:
    first, _, last = text.partition("-")
    return tuple(range(int(first), int(last or first) + 1))


def _build_parser() -> argparse.ArgumentParser:
    def build_parent_parser(**flags: dict) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        for name, kwargs in flags.items():
            parent.add_argument(f"--{name.replace('_', '-')}", **kwargs)
        return parent

    def scalar_option(default: float, description: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{description} ({default})",
        }

    def range_option(default: Sequence[int], description: str) -> dict:
        help_text = f"{description} ({default[0]}-{default[-1]})"
        return {
            "type": _parse_int_range,
            "default": default,
            "metavar": "FROM-TO",
            "help": help_text,
        }

    output = build_parent_parser(
        output={"required": True, "help": "folder for the results"}
    )
    data = build_parent_parser(
        data={"required": True, "help": "folder of the input tables"}
    )
    symbols = build_parent_parser(
        symbols={"nargs": "+", "help": "work on these symbols only"}
    )
    lookback = build_parent_parser(
        span_days=scalar_option(LOOKBACK_DAYS, "days of bars to train on")
    )
    gap = build_parent_parser(
        gap_seconds=scalar_option(SEGMENT_GAP_SECONDS, "longest pause within a segment")
    )
    label = build_parent_parser(
        margin=scalar_option(MARGIN, "rise that counts as a profit"),
        horizon=scalar_option(HORIZON, "bars after which it is measured"),
    )
    grid = build_parent_parser(
        margins_milli=range_option(
            LabelGrid.margins_milli, "margins to search, in thousandths"
        ),
        horizons=range_option(LabelGrid.horizons, "horizons to search, in bars"),
    )
    rules = build_parent_parser(
        buy_probability=scalar_option(
            TradingRules.buy_probability, "least probability for a buy"
        ),
        stop_loss=scalar_option(
            TradingRules.stop_loss, "loss at which a holding is sold"
        ),
        position_size=scalar_option(
            TradingRules.position_size, "share of the buying power per buy"
        ),
        sell_safety=scalar_option(
            TradingRules.sell_safety, "divisor of the take-profit margin"
        ),
    )
    streaming = build_parent_parser(
        every={
            "help": "keep running at this interval, such as '10 seconds'; else catch up once"
        },
        bar_store={"help": "the trader's bars: 'bars' in the output of another stream"},
    )

    parser = argparse.ArgumentParser(prog="python -m barsignals")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(name: str, help_text: str, *parents: argparse.ArgumentParser):
        return subparsers.add_parser(name, help=help_text, parents=[output, *parents])

    query_parser = add_command(
        "query", "run a ready-made query and store its result", data
    )
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    add_command("ingest", "load raw records into a bar table", data, symbols)
    add_command(
        "holdout", "train and test one label definition", data, symbols, label, lookback
    )
    research_parser = add_command(
        "research", "search all label definitions", data, symbols, grid, lookback
    )
    research_parser.add_argument(
        "--time-ordered", action="store_true", help="test on later data only"
    )
    trade_parser = add_command(
        "trade", "one pass of the trader", data, symbols, rules, grid, lookback
    )
    trade_parser.add_argument(
        "--pass-no", type=int, required=True, help="higher for each new pass"
    )
    add_command(
        "backtest", "replay the rules on the stored models", data, symbols, rules
    )
    logs_parser = add_command(
        "logs", "build the segmented timeline of a log folder", gap
    )
    logs_parser.add_argument("log_folder")
    stream_parser = add_command(
        "stream", "run a streaming job", data, streaming, rules, grid, lookback, gap
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    return parser


def _build_config[T](config_cls: type[T], args: argparse.Namespace) -> T:
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "logs":
        return logs.analyse_logs(spark, args.log_folder, args.output, args.gap_seconds)
    output_dir = args.output
    symbols = getattr(args, "symbols", None)

    def load_table(name: str) -> DataFrame:
        df = read_table(spark, args.data, name)
        return (
            df.filter(df.symbol.isin(symbols)) if symbols and name == "raw_bars" else df
        )

    match args.command:
        case "query":
            result = catalog.queries()[args.name](spark, args.data)
            return write_table(result, f"{output_dir}/{args.name}")
        case "ingest":
            return ingest.ingest_bars(load_table("raw_bars"), output_dir)
        case "holdout":
            label_args = args.margin, args.horizon
            return training.run_holdout_job(
                load_table("raw_bars"), output_dir, *label_args, args.span_days
            )
        case "research":
            protocol = search.TIME_ORDERED if args.time_ordered else search.RESEARCH
            search_args = _build_config(LabelGrid, args), args.span_days, protocol
            return training.run_research_job(
                load_table("raw_bars"), output_dir, *search_args
            )
        case "trade":
            table_names = (
                "raw_bars",
                "position_snapshots",
                "account_snapshots",
                "bot_polls",
            )
            strategy_args = (
                _build_config(TradingRules, args),
                _build_config(LabelGrid, args),
                args.span_days,
            )
            return trading.decision_pass(
                *map(load_table, table_names), output_dir, args.pass_no, *strategy_args
            )
        case "backtest":
            tables = load_table("raw_bars"), load_table("stored_models")
            return trading.backtest_job(
                *tables, output_dir, _build_config(TradingRules, args)
            )
    job, stream = _build_stream_job(spark, args, load_table)
    if args.every:
        job.start(stream, args.every).awaitTermination()
        return job.result()
    return job.catch_up(stream)


def _build_stream_job(
    spark: SparkSession,
    args: argparse.Namespace,
    load_table: Callable[[str], DataFrame],
) -> tuple[StreamJob, DataFrame]:
    read_stream = partial(stream_table, spark, args.data)
    output_dir = args.output
    rules = _build_config(TradingRules, args)
    grid = _build_config(LabelGrid, args)
    match args.name:
        case "ticks":
            return TickBarAggregator(spark, output_dir), read_stream("price_ticks")
        case "responses":
            return ResponseBarUpserter(spark, output_dir), read_stream(
                "fetch_responses"
            )
        case "features":
            return FeatureUpdater(spark, output_dir), read_stream("raw_bars")
        case "retrain":
            return ModelRetrainer(spark, output_dir, grid, args.span_days), read_stream(
                "raw_bars"
            )
        case "stop-loss":
            events = union_holdings_and_ticks(
                read_stream("position_snapshots"), read_stream("price_ticks")
            )
            return StopLossAlerts(spark, output_dir, rules), events
        case "decisions":
            static_tables = inputs.load_clean_bars(
                spark, args.data
            ), inputs.load_current_models(spark, args.data)
            job = DecisionLog(
                output_dir, *static_tables, load_table("position_snapshots"), rules
            )
            return job, read_stream("bot_polls")
        case "sessions":
            return LogSessions(spark, output_dir, args.gap_seconds), read_stream(
                "decision_log"
            )
    retrainer = Retrainer(grid, args.span_days)
    trader = Trader(
        spark, output_dir, BarStore(spark, args.bar_store), load_table, rules, retrainer
    )
    return trader, read_stream("bot_polls")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "stream" and args.name == "trader" and not args.bar_store:
        parser.error("the trader needs --bar-store")
    _run_command(SparkSession.getActiveSession() or build_session(), args).show(10)


if __name__ == "__main__":
    main()

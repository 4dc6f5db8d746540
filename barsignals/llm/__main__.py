"""Run one corpus operator from the command line: ``python -m barsignals.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barsignals.llm import queries
from barsignals.llm.chat import format_conversations
from barsignals.llm.packing import build_padded_batches, plan_batches
from barsignals.llm.tables import read_conversations, read_documents, read_pages
from barsignals.llm.tokenizer import Tokenizer
from barsignals.llm.url_filter import classify_urls
from barsignals.session import build_session

_QUERIES = [
    queries.languages,
    queries.page_texts,
    queries.quality_verdicts,
    queries.trigram_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.source_mix,
    queries.length_batches,
]


def _build_parser() -> argparse.ArgumentParser:
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument("--data", required=True, help="folder of the input tables")
    folders.add_argument("--output", required=True, help="new folder for the result")
    parser = argparse.ArgumentParser(prog="python -m barsignals.llm")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, purpose: str) -> argparse.ArgumentParser:
        return commands.add_parser(name, help=purpose, parents=[folders])

    for query in _QUERIES:
        command(query.__name__, inspect.getdoc(query)).set_defaults(query=query)
    command("chats", "Every conversation as training text with its loss mask.")
    urls = command("urls", "Every page's verdict by a list of blocked URLs.")
    urls.add_argument("blocklist", help="text file or folder with one URL per line")
    batches = command(
        "batches", "The documents as padded matrices of token ids for training."
    )
    batches.add_argument(
        "--pad-id", type=int, required=True, help="the id that fills short rows"
    )
    batches.add_argument(
        "--vocabulary", help="rank file; by default the one in TOKENIZER_DIR"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    match args.command:
        case "chats":
            result = format_conversations(read_conversations(spark, args.data))
        case "urls":
            pages = read_pages(spark, args.data).select("page_id", "url")
            result = classify_urls(pages, spark.read.text(args.blocklist).toDF("url"))
        case "batches":
            docs = read_documents(spark, args.data)
            tokenizer = Tokenizer(spark, args.vocabulary)
            plan = plan_batches(docs, tokenizer.count("text"))
            result = build_padded_batches(
                plan, docs, tokenizer.ids("text"), args.pad_id
            )
        case _:
            result = args.query(spark, args.data)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()

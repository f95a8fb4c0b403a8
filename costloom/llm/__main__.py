"""Run one corpus operator with its production settings: `python -m costloom.llm <command> <tables> <output>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from costloom.llm import queries
from costloom.session import build_session
from costloom.sources.workspace import short_lived_tables

COMMANDS = {
    "filter-urls": queries.url_verdicts,
    "score-quality": queries.quality_scores,
    "group-texts": queries.simhash_duplicates,
    "group-embeddings": queries.embedding_duplicates,
    "find-neighbours": queries.embedding_neighbours,
    "find-personal-data": queries.personal_data_report,
    "mix": queries.source_mix,
    "format-chats": queries.chat_examples,
    "pack": queries.packed_sequences,
    "shard": queries.balanced_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="costloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).partition("\n")[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("tables", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with short_lived_tables(spark):
        arguments.query(spark, arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()

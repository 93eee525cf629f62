"""Run a text operator on the tables in a data folder and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linemeter.llm import queries

COMMANDS = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.simhash_near_duplicates,
        queries.embedding_near_duplicates,
        queries.embedding_link_recall,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.secret_spans,
        queries.chat_perspectives,
        queries.document_token_counts,
        queries.token_file_round_trip,
        queries.mixture_packing,
        queries.common_lines,
        queries.phrase_collocations,
        queries.ranked_search,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark configuration comes from ``spark-submit`` or its defaults file."""
    parser = argparse.ArgumentParser(prog="linemeter.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="the folder with the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linemeter {args.command}").getOrCreate()
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a single operator on a directory of tables: ``python -m gridcast.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridcast import session
from gridcast.llm import queries

_QUERIES = (
    queries.document_languages,
    queries.document_licenses,
    queries.page_verdicts,
    queries.document_fingerprints,
    queries.document_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.byte_bpe_round_trip,
    queries.token_shard_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gridcast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--input", required=True, metavar="FOLDER", help="folder of input tables"
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or session.builder().getOrCreate(), args.input
    )
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

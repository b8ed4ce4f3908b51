"""Apply one corpus operator to a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadbeat.llm import queries
from roadbeat.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.document_languages,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.minhash_duplicates,
    queries.embedding_duplicates,
    queries.bpe_round_trip,
    queries.packed_token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m roadbeat.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, metavar="FOLDER"
        )
        subparser.add_argument("--save", required=True, metavar="FOLDER")
        if query is queries.packed_token_files:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                metavar="FOLDER",
                help="for the shards",
            )
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    save_path = args.pop("save")
    spark = SparkSession.getActiveSession() or build_session(
        f"roadbeat {query.__name__}"
    )
    query(spark, **args).write.parquet(save_path)


if __name__ == "__main__":
    main()

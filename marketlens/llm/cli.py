"""Command-line interface that runs a corpus query and writes the result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlens.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.url_verdicts,
        queries.licence_findings,
        queries.duplicate_classes,
        queries.passage_removals,
        queries.document_fingerprints,
        queries.token_round_trips,
        queries.packed_pieces,
        queries.archived_pages,
    )
}


def build_job_parser(name: str, **parser_kwargs) -> ArgumentParser:
    """Build an argument parser with the options common to all corpus jobs."""
    parser = ArgumentParser(
        name, formatter_class=RawDescriptionHelpFormatter, **parser_kwargs
    )
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    return parser


def create_spark_session(name: str, settings: Sequence[str]) -> SparkSession:
    """Get or create a session with the given KEY=VALUE settings. The Spark UI is off by default."""
    conf = {"spark.ui.enabled": "false"} | dict(pair.split("=", 1) for pair in settings)
    return (
        SparkSession.builder.appName(f"marketlens {name}")
        .config(map=conf)
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = build_job_parser("marketlens.llm", epilog=query_help)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](
        create_spark_session(args.name, args.conf), args.data
    ).write.parquet(args.output)

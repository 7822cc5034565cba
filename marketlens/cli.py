"""The command line: one command for each job. Every location is an argument."""

import dataclasses
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import totals
from marketlens.jobs.analyses import ANALYSES, Tuning, run_analyses
from marketlens.jobs.archive import Archive, load_table, probe_ids, save_id_bloom_filter
from marketlens.jobs.ingest import replay_observations
from marketlens.jobs.report import report_topic
from marketlens.jobs.training import train_and_save
from marketlens.plans.catalogue import QUERIES
from marketlens.schemas import OBSERVATIONS_SCHEMA
from marketlens.sources.json_arrays import read_array_files, write_json_arrays
from marketlens.sources.tables import stream_parquet
from marketlens.sources.text import read_lines, read_numbered_lines
from marketlens.sources.topics import FolderTopic, KafkaTopic, Topic
from marketlens.sources.versions import replace_table
from marketlens.streaming import feeds, summaries
from marketlens.streaming.archiver import build_archiver, read_archive
from marketlens.streaming.producer import publish
from marketlens.streaming.runner import POLL_INTERVAL, StreamTable

# The live tables that can be kept from a topic, and from arriving observations.
TOPIC_TABLES = {
    "totals": summaries.running_totals,
    "partitions": summaries.partition_counts,
    "distinct": summaries.running_distinct_estimate,
    "latest": summaries.latest_quotes,
    "top": summaries.running_top,
    "clean": feeds.clean_feed,
}
OBSERVATION_TABLES = {
    "sample": summaries.running_sample,
    "duplicates": feeds.duplicate_flag_feed,
    "noised": feeds.noised_feed,
}

EXPORTS = {"arrays": write_json_arrays, "pairs": totals.export_pairs}

# Spark settings that hold unless `--conf` says otherwise.
_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish each valid record of the landed responses as a keyed message."""
    options = _file_options(args)
    print(
        dict(
            publish(
                spark,
                args.responses,
                _build_topic(args),
                args.folder,
                args.interval,
                **options,
            )
        )
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of a table of observations as a keyed message."""
    replay_observations(spark.read.parquet(args.observations), _build_topic(args))


def consume(spark: SparkSession, args: Namespace) -> None:
    """Drain the topic into the raw archive, then stop."""
    print(dict(build_archiver(spark, _build_topic(args), args.folder).drain()))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load JSON-array files into a typed table."""
    _show(load_table(read_array_files(spark, args.archive), args.output).table)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a table of observations as JSON arrays, or as lines of a name and a cap."""
    EXPORTS[args.form](spark.read.parquet(args.observations), args.output)


def total(spark: SparkSession, args: Namespace) -> None:
    """Sum market cap by name over text files and write tab-separated totals."""
    job = totals.total_pair_lines if args.pairs else totals.total_json_lines
    print({"rejected_lines": job(read_lines(spark, args.lines), args.output).rejected})


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the analyses of the raw archive."""
    tuning = Tuning(
        *(getattr(args, field.name) for field in dataclasses.fields(Tuning))
    )
    _show(run_analyses(_load_archive(spark, args), args.output, tuning, args.only))


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Save a compact summary of the archive's coin ids."""
    save_id_bloom_filter(_load_archive(spark, args), args.summary)


def probe(spark: SparkSession, args: Namespace) -> None:
    """Test the coins in a table of observations against a saved summary."""
    probed = probe_ids(spark.read.parquet(args.observations), args.summary)
    _show(replace_table(probed, args.output).table)


def report(spark: SparkSession, args: Namespace) -> None:
    """Drain the topic and write the table behind each of ten charts."""
    _show(report_topic(spark, _build_topic(args), args.folder))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date as messages arrive."""
    _update_and_show(
        TOPIC_TABLES[args.table](spark, _build_topic(args), args.folder), args
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date as files of observations land."""
    rows = stream_parquet(
        spark, args.observations, OBSERVATIONS_SCHEMA, **_file_options(args)
    )
    _update_and_show(OBSERVATION_TABLES[args.table](rows, args.folder), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a market cap forest on a table of observations and save it."""
    train_and_save(spark.read.parquet(args.observations), args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict the market cap of each arriving message with a saved forest."""
    _update_and_show(
        feeds.build_scored_feed(spark, _build_topic(args), args.folder, args.model),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    result = QUERIES[args.name](spark, args.data)
    _show(replace_table(result, args.output).table if args.output else result)


def _file_options(args: Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}


def _build_topic(args: Namespace) -> Topic:
    if args.kafka_options is None:
        return FolderTopic(args.topic, _file_options(args))
    return KafkaTopic(args.topic, json.loads(args.kafka_options.read_text()))


def _load_archive(spark: SparkSession, args: Namespace) -> Archive:
    if args.lines:
        return Archive.of_lines(read_numbered_lines(spark, args.archive))
    if not args.drained:
        return Archive.of_files(read_array_files(spark, args.archive))
    records = read_archive(spark, args.archive)
    if records.isEmpty():
        raise SystemExit(f"no consumer has archived any records in {args.archive}")
    return Archive.of_records(records)


def _update_and_show(table: StreamTable, args: Namespace) -> None:
    table.run(args.interval)
    _show(table.read())


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _path_options_parser(**meanings: str) -> ArgumentParser:
    """A group of options that commands can share, starting with some required ones."""
    options = ArgumentParser(add_help=False)
    for name, meaning in meanings.items():
        options.add_argument(f"--{name}", required=True, help=meaning)
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("marketlens")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *groups: ArgumentParser, **own: str) -> ArgumentParser:
        name = run.__name__
        about = run.__doc__
        parents = [*groups, _path_options_parser(**own)]
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
        )
        added.set_defaults(run=run, batch_bytes=None)
        return added

    observations = _path_options_parser(observations="a Parquet table of observations")
    output = _path_options_parser(output="a folder for the results")

    topic = _path_options_parser(
        topic="a folder of messages, or the name of a Kafka topic"
    )
    topic.add_argument(
        "--kafka-options", type=Path, help="a JSON file of Spark's Kafka options"
    )

    archive = _path_options_parser(archive="JSON-array files")
    form = archive.add_mutually_exclusive_group()
    form.add_argument(
        "--drained", action="store_true", help="it is a consumer's folder instead"
    )
    form.add_argument(
        "--lines", action="store_true", help="it is plain JSON lines instead"
    )

    stream = _path_options_parser(folder="holds this job's position and output")
    stream.add_argument(
        "--batch-bytes", type=int, help="the most that a batch reads from files"
    )

    pace = _path_options_parser()
    pace.add_argument(
        "--interval", default=POLL_INTERVAL, help="the time between batches"
    )
    pace.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        help="stop when nothing is waiting",
    )

    tuning = _path_options_parser()
    tuning.add_argument("--only", nargs="+", choices=ANALYSES, default=ANALYSES)
    for field in dataclasses.fields(Tuning):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        tuning.add_argument(
            flag, type=field.type, default=default, help=f"by default {default}"
        )

    command(
        produce, topic, stream, pace, responses="where responses land as Parquet files"
    )
    command(replay, observations, topic)
    command(consume, topic, stream)
    command(load, output, archive="JSON-array files")
    command(export, observations, output).add_argument("form", choices=EXPORTS)
    command(total, output, lines="text files of JSON lines").add_argument(
        "--pairs",
        action="store_true",
        help="each line is a name, a tab and a cap instead",
    )
    command(analyse, archive, output, tuning)
    command(summarise, archive, summary="a folder for the summary")
    command(probe, observations, output, summary="the folder that `summarise` wrote")
    command(report, topic, stream)
    command(follow, topic, stream, pace).add_argument("table", choices=TOPIC_TABLES)
    command(watch, observations, stream, pace).add_argument(
        "table", choices=OBSERVATION_TABLES
    )
    command(train, observations, model="an unused folder for the forest")
    command(score, topic, stream, pace, model="the folder that `train` wrote")
    queries = command(query, data="the folder of the standard tables")
    queries.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    queries.add_argument("--output", help="a folder for the whole result")
    queries.formatter_class = RawDescriptionHelpFormatter
    queries.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    settings = _SPARK_CONF | dict(setting.split("=", 1) for setting in args.conf)
    builder = SparkSession.builder.appName(f"marketlens {args.run.__name__}")
    args.run(builder.config(map=settings).getOrCreate(), args)

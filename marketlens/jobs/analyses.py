"""The six analyses of the raw archive. Each writes its outputs and returns the primary one."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.archive import Archive
from marketlens.jobs.parallel import run_concurrently
from marketlens.operators import bloom, cap_model
from marketlens.operators.cleaning import complete_rows, count_complete_rows
from marketlens.operators.distinct import distinct_estimate
from marketlens.operators.duplicates import flag_probable_duplicates
from marketlens.operators.forest import ForestSettings
from marketlens.operators.noise import NoiseConfig, add_noise_to_records
from marketlens.operators.records import typed
from marketlens.operators.sampling import SAMPLE_ROWS
from marketlens.operators.similarity import (
    BUCKET_LENGTH,
    RADIUS,
    find_lsh_pairs,
    add_side_suffix,
)
from marketlens.schemas import FEATURES, METRICS, SIMILARITY_AXES, build_record_schema
from marketlens.sources.json_lines import decode_record_lines, replace_records
from marketlens.sources.tables import create_literal_table
from marketlens.sources.versions import WriteResult, resolve_current_path, replace_table
from marketlens.streaming.runner import get_or_create_seed

log = logging.getLogger(__name__)

# Maximum number of similar pairs to log. All pairs are written to the output.
PREVIEW_PAIRS = 20


@dataclass(frozen=True)
class Tuning:
    """Analysis parameters, listed in the order of `ANALYSES`."""

    capacity: int = bloom.CAPACITY
    error_rate: float = bloom.ERROR_RATE
    radius: float = RADIUS
    bucket_length: float = BUCKET_LENGTH
    directions: int = 1
    epsilon: float = NoiseConfig.epsilon
    sensitivity: float = NoiseConfig.sensitivity
    sample_size: int = SAMPLE_ROWS
    trees: int = ForestSettings.trees
    depth: int = ForestSettings.depth


def report_duplicates(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Write each record's duplicate flag to `flags`, and flagged counts per id to `flagged_ids`."""
    ids_df = archive.prepared("id").fields("id")
    flags_df = flag_probable_duplicates(
        ids_df, archive.place, config.capacity, config.error_rate
    )
    result = replace_table(flags_df, f"{output}/flags")
    counts_df = (
        result.table.filter("flagged")
        .groupBy("id")
        .agg(F.count("*").alias("flagged_records"))
    )
    log.info(
        "%d ids were flagged", replace_table(counts_df, f"{output}/flagged_ids").rows
    )
    return result


def find_similar_pairs(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Find pairs with similar market cap and volume using LSH, write them and log a preview."""
    pairs_df = find_lsh_pairs(
        _select_complete_rows(archive, SIMILARITY_AXES),
        archive.place,
        radius=config.radius,
        bucket_length=config.bucket_length,
        directions=config.directions,
    )
    result = replace_table(pairs_df, output)
    preview = [str(pair.asDict()) for pair in result.table.take(PREVIEW_PAIRS)]
    log.info("found %d pairs, among them:\n%s", result.rows, "\n".join(preview))
    return result


def release_noised(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Write each full `record` and its position as JSON lines, with noise added to the market cap.

    The secret seed is stored in `<output>-secret`, which must never be shared. Later releases reuse
    each record's noise, so it can't be averaged out across releases.
    """
    seed = get_or_create_seed(
        archive.records.sparkSession, f"{output.rstrip('/')}-secret"
    )
    noise_config = NoiseConfig(config.epsilon, config.sensitivity, seed)
    return replace_records(add_noise_to_records(archive.records, noise_config), output)


def estimate_distinct(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Write a single-register estimate of the distinct coin count. `config` is unused."""
    return replace_table(distinct_estimate(archive.fields("id")), output)


def draw_sample(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Write a uniform random sample of full records."""
    return replace_table(archive.sample(config.sample_size), output)


def explain_market_cap(
    archive: Archive, output: str, config: Tuning = Tuning()
) -> WriteResult:
    """Train a random forest and write the test set `attributions` and the feature `ranking`."""
    complete_df = _select_complete_rows(archive, METRICS)
    forest_settings = ForestSettings(config.trees, config.depth)
    holdout = cap_model.hold_out_rows(
        complete_df, archive.place, forest_settings, stashed=True
    )
    attributions = replace_table(
        holdout.attributions().drop(*METRICS), f"{output}/attributions"
    )
    ranked_features_df = cap_model.ranked_with_example(
        attributions.table, archive.place
    )
    ranking_df = ranked_features_df.select(
        "feature",
        F.lit(holdout.split.train_size).cast("bigint").alias("train_rows"),
        F.lit(holdout.split.test_size).cast("bigint").alias("test_rows"),
        *ranked_features_df.columns[1:],
    )
    replace_table(ranking_df, f"{output}/ranking")
    return attributions


def read_ranking(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest feature ranking written by `explain_market_cap`."""
    return spark.read.parquet(resolve_current_path(spark, f"{output}/ranking"))


def _select_complete_rows(archive: Archive, field_names: tuple[str, ...]) -> DataFrame:
    return complete_rows(
        archive.prepared(*field_names).fields(*field_names), field_names
    )


class Analysis(NamedTuple):
    """An analysis job and the fields it requires in each input record."""

    run: Callable[[Archive, str, Tuning], WriteResult]
    needs: tuple[str, ...] = ()


ANALYSES = {
    "duplicates": Analysis(report_duplicates),
    "similarity": Analysis(find_similar_pairs, SIMILARITY_AXES),
    "noise": Analysis(release_noised),
    "distinct": Analysis(estimate_distinct, ("id",)),
    "sample": Analysis(draw_sample),
    "explain": Analysis(explain_market_cap, METRICS),
}


def run_analyses(
    archive: Archive,
    output: str,
    config: Tuning = Tuning(),
    names: Iterable[str] = tuple(ANALYSES),
) -> DataFrame:
    """Run the named analyses on the raw records, writing each to its own subdirectory of `output`.

    Returns one row per `analysis`, with counts of its usable `input_records` and its `output_rows`.
    """
    spark, archive = archive.records.sparkSession, archive.prepared("id", *METRICS)
    jobs = {
        name: partial(ANALYSES[name].run, archive, f"{output}/{name}", config)
        for name in names
    }
    row_counts = [
        (name, result.rows) for name, result in run_concurrently(spark, jobs).items()
    ]
    output_counts_df = create_literal_table(
        spark, row_counts, "analysis string, output_rows bigint"
    )
    complete_counts_df = count_complete_rows(
        archive.fields("id", *METRICS), {name: ANALYSES[name].needs for name in jobs}
    )
    input_counts_df = complete_counts_df.select("job", "kept_rows").toDF(
        "analysis", "input_records"
    )
    return input_counts_df.join(output_counts_df, "analysis")


def summarise_by_coin(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate by `id` the results that a run of all analyses wrote to `output`.

    Returns each coin's count of `records` in the noised copy, how many were `flagged`, `sampled`
    and `explained`, and the number of `close_pairs` whose first record belongs to the coin.
    """

    def read_output(name: str) -> DataFrame:
        return spark.read.parquet(resolve_current_path(spark, f"{output}/{name}"))

    flags_df = read_output("duplicates/flags")
    position_schema = flags_df.drop("id", "flagged").schema
    noised_df = decode_record_lines(
        spark.read.text(resolve_current_path(spark, f"{output}/noise")), position_schema
    )
    dfs_by_metric = {
        "records": typed(noised_df, build_record_schema("id")),
        "flagged": flags_df.filter("flagged").select(position_schema.names),
        "sampled": read_output("sample").select(position_schema.names),
        "explained": read_output("explain/attributions").filter(
            F.col("feature") == FEATURES[0]
        ),
        "close_pairs": read_output("similarity")
        .select(add_side_suffix(position_schema.names, "a"))
        .toDF(*position_schema.names),
    }
    indicator_dfs = [
        df.withColumn(name, F.lit(1)) for name, df in dfs_by_metric.items()
    ]
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in dfs_by_metric]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), indicator_dfs
    )
    per_record_df = union_df.groupBy(position_schema.names).agg(
        F.max("id").alias("id"), *sum_exprs
    )
    return per_record_df.groupBy("id").agg(*sum_exprs)

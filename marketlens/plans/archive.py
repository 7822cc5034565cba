"""Queries over the raw archive of JSON-array files."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import analyses
from marketlens.jobs.archive import Archive, load_table, probe_ids, save_id_bloom_filter
from marketlens.operators.distinct import distinct_estimate
from marketlens.operators.records import find_archive_faults, typed
from marketlens.operators.totals import sum_caps_by_name
from marketlens.plans import sql_terms as sql
from marketlens.plans.inputs import read_for_json_processing, observations
from marketlens.plans.totals import TOTAL_MARKET_CAP_BY_NAME_SQL
from marketlens.schemas import CAP, TOTAL_COLUMNS, VOLUME, build_record_schema
from marketlens.sources.json_arrays import read_array_files, write_json_arrays
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.text import read_numbered_lines, write_lines


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_json_processing(spark, data_dir, "archive_files")


def _load_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive.of_files(_read_archive_files(spark, data_dir))


def load_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive as a typed table, keeping each record's position and full text."""
    return load_table(
        _read_archive_files(spark, data_dir), create_scratch_folder(spark)
    ).table


def archive_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unreadable files and non-object elements that archive jobs skip."""
    return find_archive_faults(_read_archive_files(spark, data_dir))


def archive_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging those whose coin id probably appeared earlier in the archive."""
    return analyses.report_duplicates(
        _load_archive(spark, data_dir), create_scratch_folder(spark)
    ).table


def archive_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of records with similar market cap and volume using LSH."""
    pairs_df = analyses.find_similar_pairs(
        _load_archive(spark, data_dir), create_scratch_folder(spark)
    ).table
    return pairs_df.select("file_id_a", "pos_a", "file_id_b", "pos_b", "distance")


def archive_noised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a noised copy of the archive and return each record's id, market cap and volume."""
    output_dir = f"{create_scratch_folder(spark)}/release"
    noised_df = analyses.release_noised(
        _load_archive(spark, data_dir), output_dir
    ).table
    return typed(noised_df, build_record_schema("id", CAP, VOLUME))


def archive_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coins in the archive with a single-register sketch."""
    return distinct_estimate(_load_archive(spark, data_dir).fields("id"))


ARCHIVE_DISTINCT_ESTIMATE_SQL = f"""
SELECT count(id) AS records, coalesce(max({sql.trailing_zeros("id")}), 0) AS max_zeros,
    1::BIGINT << max_zeros AS estimate
FROM (SELECT record ->> 'id' AS id FROM ({sql.unnest_json_array("archive_files")}))
"""


def archive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a new uniform sample of ten full records on every call."""
    return _load_archive(spark, data_dir).sample()


def archive_explain_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a market cap random forest's features by Shapley importance, and explain one example."""
    output_dir = create_scratch_folder(spark)
    analyses.explain_market_cap(_load_archive(spark, data_dir), output_dir)
    return analyses.read_ranking(spark, output_dir)


def archive_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six analyses on the archive and report what each read and wrote."""
    return analyses.run_analyses(
        _load_archive(spark, data_dir), create_scratch_folder(spark)
    )


def lines_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six analyses on a directory of JSON-lines files and summarise the results by coin."""
    scratch_dir = create_scratch_folder(spark)
    write_lines(
        read_for_json_processing(spark, data_dir, "record_lines"),
        f"{scratch_dir}/lines",
    )
    archive = Archive.of_lines(read_numbered_lines(spark, f"{scratch_dir}/lines"))
    analyses.run_analyses(archive, f"{scratch_dir}/results")
    return analyses.summarise_by_coin(spark, f"{scratch_dir}/results")


def exported_archive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as JSON-array files, read it as an archive and sum market cap by name."""
    export_dir = create_scratch_folder(spark)
    write_json_arrays(observations(spark, data_dir), export_dir)
    return sum_caps_by_name(
        Archive.of_files(read_array_files(spark, export_dir)).fields(*TOTAL_COLUMNS)
    )


EXPORTED_ARCHIVE_TOTALS_SQL = TOTAL_MARKET_CAP_BY_NAME_SQL


def seen_before_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each observed coin against a saved Bloom filter of the archive's ids."""
    bloom_filter_dir = create_scratch_folder(spark)
    save_id_bloom_filter(_load_archive(spark, data_dir), bloom_filter_dir)
    return probe_ids(observations(spark, data_dir), bloom_filter_dir)

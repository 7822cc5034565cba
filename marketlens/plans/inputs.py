"""Input readers shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.cleaning import complete_rows
from marketlens.sources.tables import read_table, repartition_small_file, table_path
from marketlens.sources.topics import FolderTopic


def observations(
    spark: SparkSession, data_dir: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the observations, keeping only rows with a valid value in all `required_columns`."""
    df = read_table(spark, data_dir, "observations")
    return complete_rows(df, required_columns) if required_columns else df


def read_for_json_processing(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a standard table, repartitioning a small file to parse or serialise JSON in parallel."""
    return repartition_small_file(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def get_landed_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the table of delivered messages."""
    return FolderTopic(table_path(data_dir, "topic_messages"))

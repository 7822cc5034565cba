"""Readers for the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import repartition_small_file, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read_and_repartition(spark, table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return _read_and_repartition(spark, table_path(data_dir, "pages"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 `quality` and `toxic` labels by `doc_id`. Not every document is labelled."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def _read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_file(spark.read.parquet(path), path)

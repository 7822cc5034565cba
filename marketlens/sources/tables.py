"""Batch and streaming readers for Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.sources import filesystem

# Bytes per core for which repartitioning a file of JSON payloads pays off. At or above the upper
# bound, the file has enough row groups for Spark to split it.
_REPARTITION_BYTES_RANGE = (64 << 10, 16 << 20)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files as they land, passing options such as `maxBytesPerTrigger` to Spark."""
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, separator, file_name = filesystem.escape_glob(path).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition the rows of a single small file so that JSON parsing runs in parallel.

    Input from a folder or a large file is returned unchanged to avoid a large shuffle.
    """
    spark = df.sparkSession
    if not filesystem.is_file(spark, path):
        return df
    size = filesystem.size(spark, path)
    cores = spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = _REPARTITION_BYTES_RANGE
    num_partitions = min(cores, size // min_bytes)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size < cores * max_bytes
        else df
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

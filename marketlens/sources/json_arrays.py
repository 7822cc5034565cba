"""Read and write archives in which each file is a single JSON array of records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.hashing import salt
from marketlens.functions.json_text import to_strict_json
from marketlens.settings import get_task_count
from marketlens.sources import filesystem
from marketlens.sources.tables import create_literal_table
from marketlens.sources.text import file_id
from marketlens.sources.versions import VersionedFolder, resolve_current_path

# A JSON array can't be split across tasks, so keep files small enough for one task to parse.
RECORDS_PER_FILE = 4000


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with a `file_id` that sorts in write order and the text as `body`.

    `body` is null for files that are not valid UTF-8. Empty files sort first.
    """
    files_df = spark.read.format("binaryFile").load(resolve_current_path(spark, path))
    body = F.try_validate_utf8(F.col("content").cast("string"))
    bodies_df = files_df.select(file_id("modificationTime", "path"), body.alias("body"))
    epoch = F.timestamp_millis(F.lit(0))
    return bodies_df.union(
        _find_empty_files(files_df).select(file_id(epoch, "url"), F.lit(""))
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the `url` of each input file that yields no row, without reading file contents."""

    def normalise_urls(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.regexp_replace(column, ":/+", ":/").alias("url"))

    listed_df = create_literal_table(
        files_df.sparkSession, zip(filesystem.list_input_files(files_df)), "url string"
    )
    return normalise_urls(listed_df, "url").join(
        normalise_urls(files_df, "_metadata.file_path"), "url", "anti"
    )


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an archive written by `write_json_arrays` using `schema`, failing on corrupt files."""
    reader = spark.read.schema(schema).options(multiLine=True, mode="FAILFAST")
    return reader.json(resolve_current_path(spark, path))


def write_json_arrays(
    df: DataFrame,
    path: str,
    key: Sequence[str] = ("seq",),
    file_records: int = RECORDS_PER_FILE,
) -> int:
    """Overwrite the archive at `path` with `df`, as JSON arrays indented by two spaces.

    Rows are hash-partitioned on the unique `key` into files of about `file_records` rows, in no
    particular order. Returns the row count. If `df` is empty, the archive is left unchanged.
    """
    spark, row_count = df.sparkSession, df.count()
    if row_count == 0:
        return 0
    file_count = math.ceil(row_count / file_records)
    # Shuffle before serialising to JSON, while the rows are still compact.
    salted_df = df.withColumn("_file", salt(key, file_count, "file").cast("int"))
    partitioned_df = salted_df.repartitionById(
        min(file_count, get_task_count(spark)), "_file"
    )
    json_objects = F.concat_ws(
        ",\n", F.collect_list(to_strict_json(df.schema, indented=True))
    )
    body = F.concat(
        F.lit("[\n  "),
        F.replace(json_objects, F.lit("\n"), F.lit("\n  ")),
        F.lit("\n]"),
    )
    bodies_df = partitioned_df.groupBy("_file").agg(body).drop("_file")
    with VersionedFolder(spark, path).new_version() as version_path:
        bodies_df.write.option("maxRecordsPerFile", 1).text(version_path)
    return row_count

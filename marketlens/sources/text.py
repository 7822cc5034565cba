"""Readers and writers for line-delimited text and tab-separated name/number pairs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import as_column, parse_number
from marketlens.settings import get_broadcast_threshold
from marketlens.sources.scratch import checkpoint_with_metrics, materialise_to_parquet
from marketlens.sources.versions import VersionedFolder, resolve_current_path

# Only a line feed ends a line. By default Spark would also split at a lone carriage return.
_LINE_END = "\n"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 2**33


def file_id(modified_at: Column | str, path_col: str) -> Column:
    """Build a file identifier that sorts by modification time."""
    return F.format_string("%015d %s", F.unix_millis(modified_at), path_col).alias(
        "file_id"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into a `line` column, stripping each file's byte order mark."""
    return spark.read.text(resolve_current_path(spark, path), lineSep=_LINE_END).toDF(
        "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the text files at `path` with its `file_id` and zero-based `pos`.

    Accepts any standard line ending. Large files are still read in parallel: each task numbers its
    own split, and the numbers are then offset by the line counts of the file's preceding splits.
    """
    lines = materialise_to_parquet(
        spark.read.text(resolve_current_path(spark, path)).select(
            file_id("_metadata.file_modification_time", "_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("number"),
            F.col("value").alias("line"),
        ),
        compression="zstd",
    )
    splits = lines.groupBy("file_id", "part").agg(
        F.count("*").alias("lines"), F.max("number").alias("last")
    )
    running_count = F.sum("lines").over(Window.partitionBy("file_id").orderBy("part"))
    offsets = splits.select(
        "file_id", "part", (running_count - 1 - F.col("last")).alias("shift")
    )
    offsets, metrics = checkpoint_with_metrics(
        offsets, bytes=F.sum(F.octet_length("file_id") + 24)
    )
    strategy = (
        "broadcast"
        if (metrics["bytes"] or 0) <= get_broadcast_threshold(spark)
        else "merge"
    )
    joined = lines.join(offsets.hint(strategy), ["file_id", "part"])
    return joined.select(
        "file_id", (F.col("number") + F.col("shift")).alias("pos"), "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as text files to a path that does not exist yet.

    Readers strip a byte order mark (BOM) from the start of a file, so an extra BOM is prepended
    when the first line itself starts with that character. Each task writes one file.
    """
    # Without a generator in between, Catalyst would number a local relation as a single partition.
    lines = lines.select(F.explode(F.array("line")).alias("line"))
    is_first = F.monotonically_increasing_id() % _PARTITION_ID_STRIDE == 0
    bom = F.when(
        is_first & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(F.concat_ws("", bom, "line")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def is_tsv_safe(column: Column | str) -> Column:
    """Check that a value is non-empty with no tabs or line breaks, as nothing can be escaped."""
    return as_column(column).rlike(r"\A[^\t\r\n]++\z")


def write_pairs(df: DataFrame, name_col: str, value_col: str, path: str) -> DataFrame:
    """Write tab-separated name/number pairs as a new version of `path` and read them back.

    Every name must pass `is_tsv_safe`. A null number is written as an empty field.
    """
    spark = df.sparkSession
    line = F.concat(
        name_col, F.lit("\t"), F.coalesce(F.col(value_col).cast("string"), F.lit(""))
    )
    with VersionedFolder(spark, path).new_version() as version_path:
        write_lines(df.select(line.alias("line")), version_path)
    return read_pairs(spark, version_path, name_col, value_col)


def read_pairs(
    spark: SparkSession, path: str, name_col: str, value_col: str
) -> DataFrame:
    """Read the output of `write_pairs` using the given column names."""
    return read_lines(spark, path).select(
        F.substring_index("line", "\t", 1).alias(name_col),
        parse_number(F.substring_index("line", "\t", -1)).alias(value_col),
    )

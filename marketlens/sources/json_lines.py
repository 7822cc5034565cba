"""JSON Lines I/O for plain lines and envelopes that wrap a `record` with its archive position.

An envelope looks like {"file_id":7,"pos":0,"record":{"id":"a"}}. The record is the last field,
so its raw JSON can be written and read without parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.json_text import strip_line_breaks, to_strict_json
from marketlens.sources.versions import (
    VersionedFolder,
    WriteResult,
    resolve_current_path,
    write_table,
)

_RECORD_KEY = ',"record":'


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines files. Without a schema, Spark infers one in an extra pass over the data."""
    return spark.read.json(resolve_current_path(spark, path), schema)


def encode_record_line(position_schema: StructType) -> Column:
    """Encode the `position_schema` columns and the raw JSON `record` column as one JSON line."""
    prefix = _strip_last_brace(to_strict_json(position_schema))
    return F.concat(prefix, F.lit(_RECORD_KEY), strip_line_breaks("record"), F.lit("}"))


def decode_record_lines(lines_df: DataFrame, position_schema: StructType) -> DataFrame:
    """Decode `value` into the position columns and `record`, reversing `encode_record_line`."""
    parts = F.split("value", _RECORD_KEY, 2)
    position = F.from_json(
        F.concat(parts[0], F.lit("}")), position_schema, {"mode": "FAILFAST"}
    )
    decoded_df = lines_df.select(position, _strip_last_brace(parts[1]))
    return decoded_df.toDF("place", "record").select("place.*", "record")


def replace_records(records_df: DataFrame, path: str) -> WriteResult:
    """Write the records and their positions as JSON Lines to a new version of `path`."""
    spark = records_df.sparkSession
    position_schema = records_df.drop("record").schema
    lines_df = records_df.select(encode_record_line(position_schema).alias("line"))
    with VersionedFolder(spark, path).new_version() as version_path:
        row_count = write_table(lines_df, version_path, "text").rows
    return WriteResult(
        decode_record_lines(spark.read.text(version_path), position_schema), row_count
    )


def _strip_last_brace(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)

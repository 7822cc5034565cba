"""Parse JSON text into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketlens.functions import json_text
from marketlens.functions.nested_numbers import convert_floats, floats_to_string_type
from marketlens.functions.numbers import parse_finite
from marketlens.schemas import QUOTE_SCHEMA


def with_parsed_fields(
    df: DataFrame, schema: StructType = QUOTE_SCHEMA, json_col: Column | str = "record"
) -> DataFrame:
    """Add a column per schema field, plus `is_object`, which is true for a strict JSON object.

    String fields keep their text unchanged and read numbers as their digits. Double fields accept
    finite numbers, quoted or not. Missing or invalid values are null and don't affect other fields.
    """
    raw_fields = json_text.parse_object(
        json_col, floats_to_string_type(schema), _string_field_names(schema)
    )
    return _convert_fields(df.withColumn("_texts", raw_fields), schema)


def _string_field_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _convert_fields(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    raw_fields = F.col("_texts")
    fields = [
        convert_floats(raw_fields[field.name], field.dataType, parse_finite).alias(
            field.name
        )
        for field in schema
    ]
    # The generator blocks predicate pushdown. Without it, Catalyst would duplicate the parsing
    # expression in every filter on a parsed field.
    inlined_fields = F.inline(
        F.array(F.struct(raw_fields.isNotNull().alias("is_object"), *fields))
    )
    return parsed_df.select("*", inlined_fields).drop("_texts")


def explode_json_arrays(df: DataFrame, *, keep_strays: bool = False) -> DataFrame:
    """Explode the JSON array in `body` into one row per element, with `pos` and `record` text.

    A body with no elements yields one row with a null `pos`; `is_array` distinguishes an empty
    array from a non-array. A truncated body yields no elements, not even the complete ones.
    Unless `keep_strays` is set, the text of a non-object element is replaced with a JSON null.
    """
    other_columns = [column for column in df.columns if column != "body"]
    elements = json_text.elements(
        "body", keep_strays=keep_strays, spelled=_string_field_names(QUOTE_SCHEMA)
    )
    arrays_df = df.withColumn("_elements", elements)
    flagged_df = arrays_df.withColumn("is_array", F.col("_elements").isNotNull())
    exploded_elements = F.posexplode_outer("_elements").alias("pos", "record")
    return flagged_df.select(*other_columns, "is_array", exploded_elements)


def filter_object_elements(elements_df: DataFrame) -> DataFrame:
    """Filter the output of `explode_json_arrays` to JSON objects."""
    return elements_df.filter(json_text.is_object("record")).drop("is_array")


def extract_archive_records(files: DataFrame) -> DataFrame:
    """Extract the records of JSON-array files as `file_id`, `pos` and `record` text."""
    return filter_object_elements(explode_json_arrays(files.select("file_id", "body")))


def archive_fields(files: DataFrame, schema: StructType = QUOTE_SCHEMA) -> DataFrame:
    """Return the same result as `typed(extract_archive_records(files))`, parsing each file once."""
    objects = json_text.parse_objects(
        "body", floats_to_string_type(schema), _string_field_names(schema)
    )
    parsed_df = files.select(
        "file_id", F.posexplode_outer(objects).alias("pos", "_texts")
    )
    return _convert_fields(parsed_df, schema).filter("is_object").drop("is_object")


def find_archive_faults(files: DataFrame) -> DataFrame:
    """Return what `extract_archive_records` skips, as `file_id`, `pos`, `fault` and `element`.

    For a non-object element, the fault is its JSON type. A file that is not a strict JSON array
    yields one row with the fault unreadable_file and a null position and element.
    """
    elements_df = explode_json_arrays(files.select("file_id", "body"), keep_strays=True)
    invalid_df = elements_df.filter(~F.col("is_array") | ~json_text.is_object("record"))
    fault = F.when(F.col("is_array"), json_text.json_type("record")).otherwise(
        "unreadable_file"
    )
    return invalid_df.select(
        "file_id", "pos", fault.alias("fault"), F.col("record").alias("element")
    )


def get_position_columns(records: DataFrame) -> list[str]:
    """Return the columns that locate a record in its archive: all except `record`."""
    return [column for column in records.columns if column != "record"]


def typed(records: DataFrame, schema: StructType = QUOTE_SCHEMA) -> DataFrame:
    """Return each record's position columns and parsed fields, without the raw text."""
    return with_parsed_fields(records, schema).drop("record", "is_object")


def parse_records_with_text(
    records: DataFrame, schema: StructType = QUOTE_SCHEMA
) -> DataFrame:
    """Return each record's position columns, parsed fields and raw `record` text."""
    return with_parsed_fields(records, schema).select(
        *get_position_columns(records), *schema.names, "record"
    )


def parse_json_lines(
    lines_df: DataFrame, schema: StructType = QUOTE_SCHEMA
) -> DataFrame:
    """Replace each JSON `line` with its parsed fields, skipping blank lines.

    A line that is not a JSON object is marked `corrupt` and has null fields.
    """
    parsed_df = with_parsed_fields(
        lines_df.filter(F.col("line").rlike(r"[^ \t\r\n]")), schema, "line"
    )
    return parsed_df.withColumn("corrupt", ~F.col("is_object")).drop(
        "line", "is_object"
    )

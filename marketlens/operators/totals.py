"""Market cap totals by coin name, with parsers for the JSON and TSV input lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, VariantType

from marketlens.functions.numbers import finite_or_null, parse_finite
from marketlens.operators.records import with_parsed_fields
from marketlens.schemas import CAP, nullable_struct
from marketlens.sources.text import is_tsv_safe

TOTAL = "total_market_cap"


def sum_caps_by_name(df: DataFrame) -> DataFrame:
    """Count `records` and sum finite market caps by name. The sum is null if no cap is finite.

    A coin polled n times is counted n times. Null names are grouped into one row.
    """
    return df.groupBy("name").agg(
        F.count("*").alias("records"), F.sum(finite_or_null(CAP)).alias(TOTAL)
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates produced by `sum_caps_by_name`."""
    return totals.groupBy("name").agg(
        F.sum("records").alias("records"), F.sum(TOTAL).alias(TOTAL)
    )


def parse_json_pairs(lines_df: DataFrame) -> DataFrame:
    """Parse `name` and market cap from each JSON line. Rejected lines get a null name.

    The name must be a string that is safe to write as TSV once leading spaces are trimmed.
    """
    # Parse the name as a variant to preserve its JSON type for the string check.
    parsed_df = with_parsed_fields(
        lines_df, nullable_struct(name=VariantType(), market_cap=DoubleType()), "line"
    )
    is_string = F.schema_of_variant("name") == "STRING"
    name = F.ltrim(F.col("name").cast("string"))
    return parsed_df.select(
        F.when(is_string & is_tsv_safe(name), name).alias("name"), CAP
    )


def parse_tsv_pairs(lines_df: DataFrame) -> DataFrame:
    """Parse `name` and market cap from each TSV line. Rejected lines get a null name.

    After trimming whitespace, a line must have exactly one tab, followed by a finite number.
    """
    parts_df = lines_df.select(
        F.split(F.btrim("line", F.lit(" \t\r\n")), "\t", 2).alias("parts")
    )
    pairs_df = parts_df.select(F.get("parts", 0), parse_finite(F.get("parts", 1))).toDF(
        "name", CAP
    )
    return pairs_df.withColumn("name", F.when(F.col(CAP).isNotNull(), F.col("name")))

"""Cast metrics to numeric types and filter out invalid or incomplete rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.functions.numbers import is_finite, parse_number, spells_number
from marketlens.schemas import METRICS


def coerce_numbers(df: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Cast string columns to double, replacing unparseable values with null.

    Adds `unparsed`, the number of values in the row that failed to parse.
    """

    def count_non_null() -> Column:
        return sum(F.col(column).isNotNull().cast("int") for column in columns)

    parsed_cols = {column: parse_number(column) for column in columns}
    parsed_df = df.withColumns({"unparsed": count_non_null(), **parsed_cols})
    return parsed_df.withColumn("unparsed", F.col("unparsed") - count_non_null())


def clean_text_metrics(df: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Keep rows with a name and all-numeric metrics (infinity allowed), cast to double."""
    is_valid = reduce(and_, map(spells_number, columns), F.col("name").isNotNull())
    parsed_cols = {column: F.col(column).try_cast("double") for column in columns}
    return df.filter(is_valid).withColumns(parsed_cols)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null and the floating-point ones are finite."""
    conditions = [
        is_finite(c) if _is_floating(df, c) else F.col(c).isNotNull() for c in columns
    ]
    return df.filter(reduce(and_, conditions))


def count_complete_rows(
    df: DataFrame, required_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each job, count the rows with and without a null or NaN in its required columns."""

    def is_present(column: str) -> Column:
        is_not_null = F.col(column).isNotNull()
        return (
            is_not_null & ~F.isnan(column) if _is_floating(df, column) else is_not_null
        )

    is_complete = {
        job: reduce(and_, map(is_present, required_cols[job]), F.lit(True))
        for job in required_cols
    }
    complete_counts = [F.count_if(is_complete[job]).alias(job) for job in required_cols]
    counts_df = df.agg(F.count("*").alias("rows"), *complete_counts)
    by_job_df = counts_df.unpivot("rows", list(required_cols), "job", "kept_rows")
    return by_job_df.withColumn(
        "dropped_rows", F.col("rows") - F.col("kept_rows")
    ).drop("rows")


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DoubleType | FloatType)

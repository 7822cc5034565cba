"""Producer-side validation of landed market service responses.

A response element is valid if it is an object with an `id` key, regardless of its value. The HTTP
status is not a reliable indicator of the body's content, so validation ignores it. Polls that
landed more than once are deduplicated after parsing, when the rows are few or narrow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json_text
from marketlens.operators.records import explode_json_arrays


def is_valid(element: Column | str) -> Column:
    """Return true for elements that may be published: objects with an `id` key."""
    return json_text.has_key(element, "id")


def validate_response_elements(responses_df: DataFrame) -> DataFrame:
    """Explode responses with `explode_json_arrays` and add a `valid` flag to each element."""
    return explode_json_arrays(responses_df).withColumn("valid", is_valid("record"))


def get_rejected_elements(responses_df: DataFrame) -> DataFrame:
    """Return the `poll_id`, `pos`, JSON type (`kind`) and text of each invalid element."""
    elements_df = explode_json_arrays(
        responses_df.select("poll_id", "body"), keep_strays=True
    )
    rejected_df = elements_df.filter(F.col("pos").isNotNull() & ~is_valid("record"))
    return rejected_df.select(
        "poll_id",
        "pos",
        json_text.json_type("record").alias("kind"),
        F.col("record").alias("element"),
    ).distinct()


def poll_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return each poll's parse outcome and its counts of valid and rejected elements."""
    arrays_df = responses_df.withColumn("elements", json_text.elements("body"))
    counts_df = arrays_df.withColumn(
        "valid", F.array_size(F.filter("elements", is_valid))
    )
    outcome = (
        F.when(F.col("elements").isNotNull(), "array")
        .when(json_text.is_json("body"), "not_array")
        .otherwise("not_json")
    )
    rejected_count = F.array_size("elements") - F.col("valid")
    return counts_df.select(
        "poll_id",
        "http_status",
        outcome.alias("outcome"),
        F.zeroifnull("valid").cast("bigint").alias("valid_records"),
        F.zeroifnull(rejected_count).cast("bigint").alias("rejected_elements"),
    ).distinct()

"""Schema discovery for schemaless JSON records."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json_text
from marketlens.schemas import build_record_schema

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Count `occurrences` and `records` for each field `path` and type (`kind`) in JSON lines.

    Paths look like `roi.times` and `tags[]`. Lines that are not JSON objects are ignored. Column
    expressions can't traverse arbitrary nesting, so traversal runs in Python. Most records differ
    only in their values, so they are grouped by structure and each structure is traversed once.
    """
    objects_df = lines_df.filter(
        json_text.parse_object("line", build_record_schema()).isNotNull()
    )
    structures_df = objects_df.groupBy(
        json_text.mask_values("line").alias("outline")
    ).count()
    counts_df = structures_df.mapInArrow(
        _count_fields, "path string, kind string, occurrences bigint, records bigint"
    )
    return counts_df.groupBy("path", "kind").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records")
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrence_counts, record_counts = Counter(), Counter()
        for row in batch.to_pylist():
            for field, count in Counter(
                _walk_fields(json.loads(row["outline"]))
            ).items():
                occurrence_counts[field] += count * row["count"]
                record_counts[field] += row["count"]
        if record_counts:
            yield pa.record_batch(
                {
                    # A key may contain a lone surrogate, which can't be encoded as UTF-8.
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in record_counts
                    ],
                    "kind": [json_type for _, json_type in record_counts],
                    "occurrences": [
                        occurrence_counts[field] for field in record_counts
                    ],
                    "records": list(record_counts.values()),
                }
            )


def _walk_fields(record: dict) -> Iterator[tuple[str, str]]:
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)

"""Pure-Python reference implementations of the library's semantics, for small inputs."""

import hashlib
import json
import math
import re
from collections.abc import Iterable, Sequence

from marketlens.schemas import METRICS
from tests.support.tables import read_rows

NOT_JSON = object()

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def parse_json(text: str | bytes | None):
    """Parse strict UTF-8 JSON, returning `NOT_JSON` if the input is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return NOT_JSON


def parse_array_elements(body: str | None) -> list:
    return value if isinstance(value := parse_json(body), list) else []


def to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_metric(value) -> float | None:
    text = to_text(value) or ""
    numeric_match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if numeric_match and math.isfinite(float(text)) else None


def parse_quote(record: dict) -> dict:
    """Parse the six quote fields that jobs read from a record."""
    text_fields = {name: to_text(record.get(name)) for name in ("id", "name")}
    return text_fields | {name: parse_metric(record.get(name)) for name in METRICS}


def archive(data_dir: str) -> dict[tuple[int, int], dict]:
    """Return the archive records keyed by (file_id, pos), in arrival order."""
    files = sorted(
        read_rows(data_dir, "archive_files"), key=lambda file: file["file_id"]
    )
    return {
        (file["file_id"], pos): element
        for file in files
        for pos, element in enumerate(parse_array_elements(file["body"]))
        if isinstance(element, dict)
    }


def read_response_elements(data_dir: str) -> dict[tuple[int, int], object]:
    return {
        (poll["poll_id"], pos): element
        for poll in read_rows(data_dir, "api_responses")
        for pos, element in enumerate(parse_array_elements(poll["body"]))
    }


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def filter_complete_rows(
    rows: Iterable[dict], metrics: Sequence[str] = METRICS
) -> list[dict]:
    return [row for row in rows if all(is_finite(row[name]) for name in metrics)]


def read_clean_observations(data_dir: str) -> list[dict]:
    return [
        row
        for row in filter_complete_rows(read_rows(data_dir, "observations"))
        if row["name"] is not None
    ]


def without_non_finite(value):
    """Replace NaN and infinity with None, recursing into dicts."""
    if isinstance(value, dict):
        return {key: without_non_finite(item) for key, item in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value


def trailing_zeros(text: str) -> int:
    digest = int.from_bytes(hashlib.sha256(text.encode()).digest())
    return (digest & -digest).bit_length() - 1


def close_pairs(points: dict, radius: float = 0.5) -> dict[tuple, float]:
    """Return the Euclidean distance for each ordered key pair less than `radius` apart."""
    sorted_keys = sorted(points, key=points.get)
    pairs = {}
    for i, a in enumerate(sorted_keys):
        for j in range(i, len(sorted_keys)):
            b = sorted_keys[j]
            dx = points[b][0] - points[a][0]
            dy = points[b][1] - points[a][1]
            if dx >= radius:
                break
            if (distance := math.sqrt(dx * dx + dy * dy)) < radius:
                pairs[a, b] = pairs[b, a] = distance
    return pairs


def assert_laplace(samples: Sequence[float], scale: float = 1.0) -> None:
    """Assert the mean and mean absolute value match Laplace noise within five standard errors."""
    if len(samples) >= 100:
        tolerance = 5 * scale / math.sqrt(len(samples))
        assert abs(sum(samples) / len(samples)) < tolerance * math.sqrt(2)
        assert abs(sum(map(abs, samples)) / len(samples) - scale) < tolerance


def assert_sums_to(terms: Sequence[float], total: float) -> None:
    assert abs(math.fsum(terms) - total) <= 1e-9 * max(map(abs, terms)), (terms, total)

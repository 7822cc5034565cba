"""Column expressions for text and arrays."""

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_pattern(separators: Iterable[str]) -> str:
    """Build a regex that matches a run of characters other than the given ASCII separators.

    Separators are listed individually because Java matches a character list with a single table
    lookup but checks ranges sequentially.
    """
    return "[^" + "".join(rf"\x{ord(separator):02x}" for separator in separators) + "]+"


WORD_PATTERN = token_pattern(string.whitespace)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text in order. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(values: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)

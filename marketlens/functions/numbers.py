"""Number parsing, and arithmetic that is valid across the full range of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals such as "7d" and "0x1p3", so text must match this first.
_DECIMAL_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A *+[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity)) *+\z"

# Doubles of this magnitude and above have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice and both push down to Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def spells_number(text: Column | str) -> Column:
    """Return true if the text is an ASCII decimal or infinity, ignoring surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Parse text to the nearest double, returning null if it fails `spells_number`."""
    return F.when(spells_number(text), as_column(text).try_cast("double"))


def parse_finite(text: Column | str) -> Column:
    """Parse like `parse_number`, but return null for infinities and values that overflow a double."""
    return F.nullif(F.nullif(parse_number(text), F.lit(math.inf)), F.lit(-math.inf))


def floor_double(value: Column) -> Column:
    """Return the floor as a double. Spark's `floor` returns a bigint, which can saturate."""
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def bit_mask(position: Column | str) -> Column:
    """Return a bigint with only the given bit set, equal to `2**position` for positions up to 62."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), as_column(position).cast("int")
    )


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm of a 2D vector."""
    return F.sqrt(dx * dx + dy * dy)

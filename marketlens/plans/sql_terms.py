"""DuckDB SQL fragments shared by the queries' SQL definitions."""

from marketlens.schemas import METRICS

_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(expr: str) -> str:
    """Build SQL that parses a string as a double, including infinities, or null if invalid."""
    is_numeric = (
        f"regexp_full_match({expr}, ' *[+-]?({_DECIMAL_PATTERN}|(?i:inf|infinity)) *')"
    )
    return f"CASE WHEN {is_numeric} THEN try_cast(trim({expr}) AS DOUBLE) END"


def finite_number(expr: str) -> str:
    """Build SQL that parses a string as a double, or null if invalid or infinite."""
    return f"CASE WHEN isfinite({number(expr)}) THEN {number(expr)} END"


def strict_json(expr: str) -> str:
    """Build SQL that parses a string as strict JSON, or null if invalid.

    Rejects NaN and trailing commas, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN NOT {is_nonstandard} THEN try_cast({expr} AS JSON) END"


def trailing_zeros(expr: str) -> str:
    """Build SQL that counts the trailing zero bits in a string's SHA-256 digest."""
    return f"(256 - length(rtrim(unhex(sha256({expr}))::BIT::VARCHAR, '0')))::INTEGER"


def unnest_json_array(table_name: str) -> str:
    """Build a query that explodes the JSON array in `body` into one row per `record`."""
    return f"SELECT *, unnest(json_extract({strict_json('body')}, '$[*]')) AS record FROM {table_name}"


# The six fields that jobs read, extracted from the JSON column `record`.
FIELDS = ", ".join(
    ["record ->> 'id' AS id", "record ->> 'name' AS name"]
    + [
        finite_number(f"(record ->> '{metric}')") + f" AS {metric}"
        for metric in METRICS
    ]
)

IS_CLEAN = " AND ".join(
    ["name IS NOT NULL", *(f"isfinite({metric})" for metric in METRICS)]
)

CLEAN_OBSERVATIONS = f"SELECT * FROM observations WHERE {IS_CLEAN}"

MESSAGES = f"""
SELECT *, coalesce(json_type(record) = 'OBJECT', false) AS readable, {FIELDS}
FROM (
    SELECT *, {strict_json("text")} AS record
    FROM (
        SELECT partition_no, msg_offset, msg_time, msg_value, try(decode(msg_value)) AS text,
            count(*) AS deliveries
        FROM topic_messages GROUP BY partition_no, msg_offset, msg_time, msg_value
    )
)
"""

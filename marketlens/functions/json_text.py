"""Column expressions to parse strict JSON against a schema, manipulate it and serialise it.

Records are kept as raw text, so unknown fields pass through unchanged.
"""

import re
import secrets
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from marketlens.functions.nested_numbers import convert_floats
from marketlens.functions.numbers import as_column, finite_or_null

# The first character of a JSON value determines its type. Any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Match a string's contents and any key or scalar token. Both patterns assume valid JSON.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_TOKEN_PATTERN = rf'"{_STRING_BODY_PATTERN}"|[-+.\w]++'

# Valid JSON never contains this control character unescaped, so it is safe to use as a marker.
_MARKER_CHAR = "\x01"

# Spark's parser stops after the first value and ignores trailing content. Text is therefore parsed
# as the first element of an array, and is a single complete value only if the second element is the
# end marker. The marker and the array's key are random, so input can't close and reopen the wrapper.
_END, _VALUES = (f"{prefix}{secrets.token_hex(8)}" for prefix in ("end", "values"))
_END_MARKER_OBJECT = f'{{"{_END}":"{_END}"}}'

# Matches the parser's output for numbers with a fraction or an exponent, and for -0.
_REFORMATTED_NUMBER_PATTERN = r'-?[0-9]++\.[-0-9E]++|"-?Infinity"|0'

_STRING_ARRAY_TYPE = ArrayType(StringType())

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def is_json(text: Column | str) -> Column:
    """Return true if the text is exactly one strict JSON value, ignoring surrounding whitespace."""
    return _evaluate_once(
        _parse_with_end_marker(text, StringType(), f'"{_END}"'),
        lambda p: _is_fully_parsed(p, _second_value(p)),
    )


def parse_object(
    text: Column | str, schema: StructType, spelled: Sequence[str] = ()
) -> Column:
    """Parse a strict JSON object with the given schema, returning null for any other text.

    A field with a type mismatch becomes null without affecting the others. String fields listed in
    `spelled` preserve number literals exactly; the parser would otherwise reformat 1.50 as 1.5.
    """
    text = as_column(text)
    # Spark reports type mismatches and syntax errors the same way. Reparse to tell them apart.
    is_valid_object = text.rlike(r"\A\s*+\{") & is_json(text)

    def extract_fields(parsed: Column) -> Column:
        is_complete = _is_fully_parsed(parsed, _second_value(parsed)[_END])
        return F.when(
            is_complete | is_valid_object,
            _restore_number_literals(_first_value(parsed), text, spelled),
        )

    return _evaluate_once(
        _parse_with_end_marker(text, _with_marker_field(schema), _END_MARKER_OBJECT),
        extract_fields,
    )


def parse_objects(
    text: Column | str, schema: StructType, spelled: Sequence[str] = ()
) -> Column:
    """Parse each item of `elements` as `parse_object` would, in a single pass where possible."""
    marked_schema = _with_marker_field(schema)

    def parse_element(element: Column) -> Column:
        fields = _evaluate_once(
            F.from_json(element, marked_schema),
            lambda f: _restore_number_literals(f, element, spelled),
        )
        return F.when(is_object(element), fields)

    def extract_objects(parsed: Column) -> Column:
        is_complete = _is_fully_parsed(parsed, F.get(_second_value(parsed), 0)[_END])
        is_exact = ~F.exists(
            _first_value(parsed), lambda fields: _may_be_reformatted(fields, spelled)
        )
        fallback = F.transform(elements(text, spelled=spelled), parse_element)
        return F.when(is_complete & is_exact, _first_value(parsed)).otherwise(fallback)

    return _evaluate_once(
        _parse_with_end_marker(
            text, ArrayType(marked_schema), f"[{_END_MARKER_OBJECT}]"
        ),
        extract_objects,
    )


def elements(
    text: Column | str, *, keep_strays: bool = False, spelled: Sequence[str] = ()
) -> Column:
    """Return the text of each element of a strict JSON array, or null for any other input.

    Non-object elements become JSON nulls unless `keep_strays` is set. Numbers under the `spelled`
    keys preserve their exact literals; other numbers preserve their value.
    """
    text = as_column(text)
    # Several times slower, but lossless for every element type.
    exact_elements = F.transform(
        F.from_json(_quote_tokens(text), _STRING_ARRAY_TYPE), _unquote_tokens
    )

    # The parser unquotes strings, so a string can be mistaken for an object. It also converts
    # numbers that overflow a double to Infinity.
    has_object_like_string = text.contains('"{') | text.contains('"\\u007')

    def is_usable(element: Column) -> Column:
        reformat_checks = [
            element.rlike(f'"{re.escape(key)}":(?:{_REFORMATTED_NUMBER_PATTERN})[,}}]')
            for key in spelled
        ]
        is_changed = reduce(or_, reformat_checks, element.contains("Infinity"))
        return F.when(is_object(element), ~is_changed).otherwise(not keep_strays)

    def extract_elements(parsed: Column) -> Column:
        parsed_elements = _first_value(parsed)
        is_intact = F.forall(parsed_elements, is_usable) & ~has_object_like_string
        result = F.when(is_intact, parsed_elements).otherwise(exact_elements)
        if not keep_strays:
            result = F.transform(
                result, lambda x: F.when(is_object(x), x).otherwise("null")
            )
        return F.when(
            _is_fully_parsed(parsed, F.get(_second_value(parsed), 0))
            & parsed_elements.isNotNull(),
            result,
        )

    return _evaluate_once(
        _parse_with_end_marker(text, _STRING_ARRAY_TYPE, f'["{_END}"]'),
        extract_elements,
    )


def json_type(element: Column | str) -> Column:
    """Return the type of an item from `elements`: object, array, string, number, boolean or null."""
    type_map = F.create_map(
        *[F.lit(text) for pair in _TYPE_BY_FIRST_CHAR.items() for text in pair]
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(element, 1, 1)), F.lit("number")
    )


def is_object(element: Column | str) -> Column:
    """Return true if an item from `elements` is a JSON object."""
    return as_column(element).startswith("{")


def has_key(element: Column | str, key: str) -> Column:
    """Return true if an item from `elements` has this top-level key, even with a null value."""
    is_first_key = as_column(element).startswith(f'{{"{key}":')
    contains_key = F.array_contains(F.json_object_keys(element), key)
    return F.coalesce(is_first_key | contains_key, F.lit(False))


def replace_number(record: Column | str, key: str, number: Column) -> Column:
    """Replace a top-level key's value in a valid JSON object, preserving all other tokens.

    `key` must be a plain ASCII word. `number` must be finite, and null unless the old value was a
    scalar.
    """
    record = as_column(record)
    new_literal = F.coalesce(number.cast("string"), F.lit("null"))

    def format_entry(entry: Column) -> Column:
        value = F.when(F.get_json_object(entry["key"], "$") == key, new_literal)
        return F.concat(
            entry["key"], F.lit(":"), value.otherwise(_unquote_tokens(entry["value"]))
        )

    entries = F.map_entries(F.from_json(_quote_tokens(record), "map<string, string>"))
    rebuilt = F.concat(
        F.lit("{"), F.array_join(F.transform(entries, format_entry), ","), F.lit("}")
    )

    def replace_value(parts: Column) -> Column:
        # Splicing is safe if the key occurs once and no Unicode escape could hide a duplicate.
        can_splice = (
            number.isNotNull()
            & (F.array_size(parts) == 2)
            & ~record.rlike(r"\\u00[3-7]")
        )
        spliced = F.concat(
            F.get(parts, 0), F.lit(f'"{key}":'), new_literal, F.get(parts, 1)
        )
        return F.when(can_splice, spliced).otherwise(rebuilt)

    return _evaluate_once(
        F.split(record, rf'"{key}"\s*+:\s*+(?:{_TOKEN_PATTERN})?'), replace_value
    )


def mask_values(text: Column | str) -> Column:
    """Replace strings in valid JSON with empty strings and numbers with 0, preserving keys."""
    key_or_value = (
        rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|[-0-9][-+.\w]*+'
    )
    marked = F.regexp_replace(text, key_or_value, f"$1$2$3{_MARKER_CHAR}")
    # A marker that doesn't follow a key or a string is a placeholder for a number.
    return _apply_replacements(
        marked, {f":{_MARKER_CHAR}": ":", f'"{_MARKER_CHAR}': '"', _MARKER_CHAR: "0"}
    )


def strip_line_breaks(text: Column | str) -> Column:
    """Replace line breaks with spaces. In valid JSON they only occur between tokens."""
    return _apply_replacements(text, {"\n": " ", "\r": " "})


def to_strict_json(schema: StructType, *, indented: bool = False) -> Column:
    """Serialise the columns in `schema` as one JSON object.

    Null fields are included. JSON can't represent NaN or infinity, so they become null at any depth.
    """
    fields = [
        convert_floats(F.col(f"`{f.name}`"), f.dataType, finite_or_null).alias(f.name)
        for f in schema
    ]
    return F.to_json(
        F.struct(*fields), _WRITE_OPTIONS | {"pretty": str(indented).lower()}
    )


def _parse_with_end_marker(
    text: Column | str, value_type: DataType, end_marker: str
) -> Column:
    """Parse the text followed by an end marker, setting the `fault` field on any parse error."""
    wrapped = F.concat(F.lit(f'{{"{_VALUES}":['), text, F.lit(f",{end_marker}]}}"))
    wrapper_schema = (
        StructType().add(_VALUES, ArrayType(value_type)).add("fault", StringType())
    )
    return F.from_json(wrapped, wrapper_schema, _READ_OPTIONS)


def _may_be_reformatted(fields: Column, field_names: Sequence[str]) -> Column:
    matches = [
        fields[name].rlike(rf"\A(?:{_REFORMATTED_NUMBER_PATTERN})\z").eqNullSafe(True)
        for name in field_names
    ]
    return reduce(or_, matches, F.lit(False))


def _restore_number_literals(
    fields: Column, text: Column, field_names: Sequence[str]
) -> Column:
    """Restore the named fields' original number literals from a valid object's JSON text."""

    def restore(tokens: Column) -> Column:
        result = fields
        for name in field_names:
            matches = F.filter(
                tokens, lambda entry: F.get_json_object(entry["key"], "$") == name
            )
            token = F.try_element_at(matches, F.lit(-1))["value"]
            literal = F.when(token.rlike(r"\A[-0-9]"), token).otherwise(fields[name])
            result = result.withField(f"`{name}`", literal)
        return result

    tokens = F.map_entries(F.from_json(_quote_tokens(text), "map<string, string>"))
    return F.when(
        _may_be_reformatted(fields, field_names), _evaluate_once(tokens, restore)
    ).otherwise(fields)


def _with_marker_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_END, StringType())])


def _first_value(parsed: Column) -> Column:
    return F.get(parsed[_VALUES], 0)


def _second_value(parsed: Column) -> Column:
    return F.get(parsed[_VALUES], 1)


def _is_fully_parsed(parsed: Column, marker: Column) -> Column:
    return parsed["fault"].isNull() & marker.eqNullSafe(_END)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _apply_replacements(text: Column | str, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _quote_tokens(text: Column | str) -> Column:
    """Quote each key and scalar in valid JSON as a string containing its original text.

    [1e999, "a"] becomes ["1e999", "\\"a\\""], which stops the parser from normalising any token.
    """
    marked = F.regexp_replace(text, _TOKEN_PATTERN, f"{_MARKER_CHAR}$0{_MARKER_CHAR}")
    return _apply_replacements(marked, {"\\": "\\\\", '"': '\\"', _MARKER_CHAR: '"'})


def _unquote_tokens(value: Column) -> Column:
    """Recover the original text of a value parsed as a string from `_quote_tokens` output."""
    is_nested = value.startswith("{") | value.startswith("[")
    return F.when(is_nested, F.regexp_replace(value, r'\\([\\"])|"', "$1")).otherwise(
        value
    )

"""Converting every float of a declared type, however deeply it is nested."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def floats_to_string_type(declared: DataType) -> DataType:
    """The declared type with strings in place of floats, to read values before judging them."""
    match declared:
        case DoubleType() | FloatType():
            return StringType()
        case ArrayType():
            return ArrayType(
                floats_to_string_type(declared.elementType), declared.containsNull
            )
        case MapType():
            values = floats_to_string_type(declared.valueType)
            return MapType(declared.keyType, values, declared.valueContainsNull)
        case StructType():
            return StructType(
                [
                    StructField(f.name, floats_to_string_type(f.dataType), f.nullable)
                    for f in declared
                ]
            )
    return declared


def convert_floats(
    value: Column, declared: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Apply `convert` wherever the declared type has a float."""

    def visit(part: Column, part_type: DataType) -> Column:
        return convert_floats(part, part_type, convert)

    if floats_to_string_type(declared) == declared:
        return value
    match declared:
        case ArrayType():
            return F.transform(
                value, lambda element: visit(element, declared.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, entry: visit(entry, declared.valueType)
            )
        case StructType():
            fields = [visit(value[f.name], f.dataType).alias(f.name) for f in declared]
            return F.when(value.isNotNull(), F.struct(*fields))
    return convert(value)

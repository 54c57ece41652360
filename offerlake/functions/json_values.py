"""Strict JSON parsing with lenient typed accessors for the parsed values.

A field's type can vary between postings from the same board. For a string field, ``from_json``
returns an object's JSON text and normalizes 1.50 to 1.5. To avoid this, :func:`parse` first tags every scalar:
the string "a" becomes "#a" and the number 1.50 becomes "1.50#". Any value can then be stored as a string
whose prefix or suffix identifies its type, and values of an unexpected type are read as null.

Spark's ``variant`` type would make the tags unnecessary, but it decodes strings with the JVM's default charset,
which corrupts accented characters on machines with a non-UTF-8 locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from offerlake.functions.expressions import ColumnOrName, as_column, let

_TAG = "#"
_END = "end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# Also match unterminated strings, which would otherwise be rescanned from every quote they contain.
_SCALAR = rf'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)(?:"|\\?\z)|({_NUMBER})(?!\s*:)'


def parse(text: ColumnOrName) -> Column:
    """Parse ``text`` into a tagged value; return null unless the entire input is one valid JSON object or array."""
    tagged = F.regexp_replace(text, _SCALAR, f'"$2{_TAG}$1"')
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    wrapped = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f',"{_END}"]')), "array<string>", _STRICT
    )

    def unwrap_if_valid(pair: Column) -> Column:
        value = F.get(pair, 0)
        return F.when(
            (F.get(pair, 1) == _END) & (is_object(value) | is_array(value)), value
        )

    return let(wrapped, unwrap_if_valid)


def dump(value: ColumnOrName) -> Column:
    """Serialize a tagged object or array back to plain JSON."""
    return F.regexp_replace(
        F.regexp_replace(value, rf'(?<!\\)"({_NUMBER}){_TAG}"', "$1"),
        rf'(?<!\\)"{_TAG}',
        '"',
    )


def is_object(value: ColumnOrName) -> Column:
    return as_column(value).startswith("{")


def is_array(value: ColumnOrName) -> Column:
    return as_column(value).startswith("[")


def get_path(value: ColumnOrName, path: str) -> Column:
    """The value at a path of member names, such as ``$.company.name``."""
    if path == "$":
        return as_column(value)
    return F.when(
        is_object(value), F.get_json_object(value, path.replace(".", f".{_TAG}"))
    )


def extract_fields(value: Column, field_names: Sequence[str]) -> Column:
    """Return a struct of the named fields, or null if the value isn't an object."""

    def build_schema(prefix: str) -> str:
        return (
            f"struct<{', '.join(f'`{prefix}{name}`: string' for name in field_names)}>"
        )

    return F.when(is_object(value), F.from_json(value, build_schema(_TAG))).cast(
        build_schema("")
    )


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.when(is_array(value), F.from_json(value, "array<string>"))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))


def as_text(value: Column) -> Column:
    """Return a JSON string or number as text, preserving the number's original formatting."""
    return as_string(value).when(
        value.endswith(_TAG), F.substring_index(value, _TAG, 1)
    )


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.when(~value.startswith(_TAG), as_text(value).cast("double"))


def as_type(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to ``data_type``. Fields declared as ``variant`` stay tagged for the accessors above."""

    def convert_fields(raw_struct: Column) -> Column:
        return F.struct(
            *[
                as_type(raw_struct.getField(f.name), f.dataType).alias(f.name)
                for f in data_type
            ]
        )

    match data_type:
        case StructType():
            return let(extract_fields(value, data_type.names), convert_fields)
        case ArrayType():
            return F.transform(
                items(value), lambda item: as_type(item, data_type.elementType)
            )
        case StringType():
            return as_text(value)
        case NumericType():
            return as_number(value).try_cast(data_type)
        case BooleanType():
            return F.when(value.isin("true", "false"), value == "true")
        case VariantType():
            return value
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")

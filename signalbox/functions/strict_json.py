"""JSON parsing that is strict about syntax and lenient about field types.

The input must be exactly one complete JSON object. A missing or mistyped field becomes null without
affecting the others. ``from_json`` alone guarantees neither: it ignores content after the first
object and reports type mismatches and truncated messages the same way. Reading therefore takes two
steps: call `parse`, which is expensive and should be evaluated once, then apply the cheap
`is_object` and `field` to its result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Key for both the wrapper object and its end sentinel. It is random so that no message can close
# the wrapper early or inject another one.
_WRAPPER_KEY = f"_{secrets.token_hex(8)}"


def parse(text: Column, schema: StructType) -> Column:
    """Parse ``text`` in a wrapper whose end sentinel detects truncation and trailing content."""
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['), text, F.lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    return _parse_wrapped_json(
        wrapped, [StructField(f.name, _to_parse_type(f.dataType)) for f in schema]
    )


def _parse_wrapped_json(wrapped: Column, fields: list[StructField]) -> Column:
    items_type = ArrayType(StructType(fields).add(_WRAPPER_KEY, "boolean"))
    wrapper_schema = StructType().add(_WRAPPER_KEY, items_type).add("suspect", "string")
    return F.from_json(wrapped, wrapper_schema, PARSER_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the input was exactly one complete JSON object.

    Only rows flagged as corrupt are reparsed, with no data fields, so that only syntax errors fail.
    """
    items = parsed[_WRAPPER_KEY]
    corrupt_record = parsed["suspect"]
    is_single_object = (F.size(items) == 2) & F.get(items, 0).isNotNull()
    has_sentinel = F.get(items, 1)[_WRAPPER_KEY].isNotNull()
    return (
        is_single_object
        & has_sentinel
        & (
            corrupt_record.isNull()
            | _parse_wrapped_json(corrupt_record, [])["suspect"].isNull()
        )
    )


def body(parsed: Column) -> Column:
    """Return the object as a struct for use with `field`, or null if it was not a valid object."""
    return F.when(is_object(parsed), F.get(parsed[_WRAPPER_KEY], 0))


def field(body_struct: Column, schema_field: StructField) -> Column:
    """Extract one field from a `body` struct as its declared type."""
    value = body_struct[schema_field.name]
    if isinstance(schema_field.dataType, ArrayType):
        return F.transform(
            value, lambda item: _typed(item, schema_field.dataType.elementType)
        )
    return value


def _to_parse_type(data_type: DataType) -> DataType:
    """Read array elements as variants so that one mistyped element does not null the array."""
    return ArrayType(VariantType()) if isinstance(data_type, ArrayType) else data_type


def _typed(item: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, StructType, ArrayType)):
        return item.try_cast(data_type)
    # to_json preserves the quotes around a quoted number, so it casts to null.
    return F.to_json(item).try_cast(data_type)

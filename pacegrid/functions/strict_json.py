"""Strict JSON parsing with schema validation.

``from_json`` alone is too permissive: it coerces any value to a string, accepts single quotes,
returns partial results for corrupt records and ignores trailing content after the first value.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pacegrid.functions.numeric import is_finite

_CORRUPT_RECORD_COLUMN = "_failed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

Test = Callable[[Column], Column]


def _is_single_json_value(text: Column) -> Column:
    """Check that there is no trailing content after the first JSON value.

    The text is wrapped in an array with its hash as a sentinel, which must be the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    return (
        F.get_json_object(
            F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "$[1]"
        )
        == sentinel
    )


def _has_type(value: Column, *type_names: str) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(*type_names)


def _is_unambiguous_string(value: Column) -> Column:
    """Check that a parsed string could not have been coerced from another JSON type."""
    return ~F.lit("-0123456789[{").contains(F.left(value, F.lit(1))) & ~value.isin(
        "true", "false"
    )


def _is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. JSON null is accepted as a missing string."""
    return _has_type(value, "STRING", "VOID")


def _strings_as_variants(data_type: DataType) -> DataType:
    """Replace string types with variants, which preserve the JSON type but are slower."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strings_as_variants(f.dataType)) for f in data_type]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _matches_schema(
    value: Column, data_type: DataType, string_predicate: Test, nullable: bool = False
) -> Column:
    """Check that required values are non-null and every string satisfies ``string_predicate``."""
    if isinstance(data_type, ArrayType):
        checks = [
            F.forall(
                value,
                lambda item: _matches_schema(
                    item, data_type.elementType, string_predicate
                ),
            )
        ]
    elif isinstance(data_type, StructType):
        checks = [
            _matches_schema(value[f.name], f.dataType, string_predicate, f.nullable)
            for f in data_type
        ]
    else:
        checks = [string_predicate(value)] if isinstance(data_type, StringType) else []
    is_valid = reduce(operator.and_, checks, value.isNotNull())
    return value.isNull() | is_valid if nullable else is_valid


def _parse_and_validate(
    text: Column, fields: Iterable[StructField], predicate: Test
) -> Column:
    """Parse a JSON object into a struct, or null if it is corrupt or fails ``predicate``."""
    parsed = F.from_json(
        text,
        StructType([*fields]).add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )
    # Wrap in an array so the JSON is parsed once, however often the predicate references it.
    valid_records = F.filter(
        F.array(parsed),
        lambda record: record[_CORRUPT_RECORD_COLUMN].isNull() & predicate(record),
    )
    return F.get(valid_records, 0)


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object. Never null."""
    return _parse_and_validate(
        text, [], lambda _: _is_single_json_value(text)
    ).isNotNull()


def decode_json(text: Column, schema: str, unchecked: Iterable[str] = ()) -> Column:
    """Parse exactly one JSON object matching a DDL schema into a struct; null for other input.

    ``NOT NULL`` fields and array elements must be non-null. Other fields may be null or missing,
    and fields outside the schema are ignored. ``bigint`` requires a 64-bit integer and ``double``
    accepts any number. The input is reparsed only if one of its strings looks like another type.
    Fields in ``unchecked`` are appended as strings without validation.
    """
    expected_schema = StructType.fromDDL(schema)
    variant_record = _parse_and_validate(
        text,
        _strings_as_variants(expected_schema),
        lambda record: _matches_schema(record, expected_schema, _is_string),
    )

    def is_valid_record(record: Column) -> Column:
        has_required = _matches_schema(record, expected_schema, F.isnotnull)
        types_match = _matches_schema(
            record, expected_schema, _is_unambiguous_string
        ) | (has_required & variant_record.isNotNull())
        return types_match & _is_single_json_value(text)

    unchecked_fields = (StructField(name, StringType()) for name in unchecked)
    return _parse_and_validate(
        text, [*expected_schema, *unchecked_fields], is_valid_record
    )


def null_unless_json_string(value: Column, text: Column, field_name: str) -> Column:
    """Return the parsed ``value`` if ``field_name`` is a JSON string in ``text``, otherwise null."""
    is_json_string = _has_type(
        F.from_json(text, f"{field_name} variant")[field_name], "STRING"
    )
    return F.when(
        value.isNull() | _is_unambiguous_string(value) | is_json_string, value
    )


def encode_json(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object, omitting null fields."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "true"})


def parse_object_array(text: Column, field_names: Iterable[str]) -> Column:
    """Parse a single JSON array of objects, reading ``field_names`` as variants; null if invalid."""
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    wrapped_json = F.concat(F.lit('{"records":'), text, F.lit("}"))
    records = decode_json(
        wrapped_json, f"records array<struct<{fields_ddl}>> NOT NULL"
    )["records"]
    return F.when(_is_single_json_value(text), records)


def _coerce_field(value: Column, field: StructField) -> Column:
    text = value.cast("string")
    cast_value = value.try_cast(field.dataType)
    if isinstance(field.dataType, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(field.dataType, LongType):
        is_digit_string = _has_type(value, "STRING") & text.rlike(_DIGITS_PATTERN)
        return F.when(_has_type(value, "BIGINT") | is_digit_string, cast_value)
    if isinstance(field.dataType, DoubleType):
        return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(cast_value), cast_value)
    return F.when(_has_type(value, "BIGINT", "DECIMAL", "DOUBLE"), cast_value)


def coerce_fields(record: Column, schema: str) -> Column:
    """Coerce a manually maintained record to ``schema``, setting incompatible fields to null.

    Empty strings also become null. A ``bigint`` may be written as a string of digits and a
    ``double`` as a numeric string; a ``decimal`` must be a JSON number, and is rounded half up.
    """
    fields = StructType.fromDDL(schema)
    return F.struct(*(_coerce_field(record[f.name], f).alias(f.name) for f in fields))

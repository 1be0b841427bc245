"""Strict parsing and serialization of JSON message payloads."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from viewlake.functions.text import quoted_col, map_text_values
from viewlake.functions.times import iso_text, to_utc_ntz
from viewlake.schemas import VARIANT, LONG, STRING, schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "__payload_hash__"

# JSON type names, keyed by the first three letters of the SQL type that Spark reports for a variant.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "STR": "string",
    "BIG": "integer",
    "ARR": "array",
    "OBJ": "object",
}

JSON_OBJECT_SCHEMA = MapType(STRING, VARIANT)


def is_json_object(payload: Column) -> Column:
    """Check whether the entire payload is a single well-formed JSON object.

    ``from_json`` stops once the first object closes and tolerates errors in the fields it reads. The payload is
    therefore parsed as the first of two array elements, with all its fields skipped, and is valid only if the parser
    reaches the second. That sentinel element contains the payload's own hash, so the payload cannot spoof it.
    """
    payload_hash = xxhash64(payload)
    wrapped_json = concat(
        lit("["),
        payload,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        payload_hash.cast("string"),
        lit("}]"),
    )
    elements = from_json(
        wrapped_json, ArrayType(schema(**{_SENTINEL_FIELD: LONG})), _STRICT_JSON_OPTIONS
    )
    starts_with_brace = btrim(payload, lit(" \t\n\r")).startswith("{")
    return starts_with_brace & get(elements, 1)[_SENTINEL_FIELD].eqNullSafe(
        payload_hash
    )


def parse_json_object(payload: Column, payload_schema: StructType | MapType) -> Column:
    """Parse ``payload`` with ``payload_schema``, returning null unless it passes :func:`is_json_object`.

    A type mismatch nulls only the affected field: bigint accepts only JSON integers within 64 bits,
    double accepts any number, string accepts anything (as JSON text), and variant preserves the value and its type.
    For duplicate keys the last value is used; this function sets the session config that allows them in variants.

    The result is a single-row generator and must be selected as a top-level column. This prevents the optimizer
    from duplicating the parse expression into every filter on a parsed field.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return explode(
        array(
            when(
                is_json_object(payload),
                from_json(payload, payload_schema, _STRICT_JSON_OPTIONS),
            )
        )
    )


def is_json_non_null(value: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast a variant field to ``string``, ``bigint`` or ``boolean`` if it already has that type, otherwise return null."""
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))


def is_json_number(value: Column) -> Column:
    """Check whether a variant field is a JSON number of any type."""
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def deduplicate_json_fields(field_map: Column) -> Column:
    """Return the (key, value) entries of a parsed object, keeping the last occurrence of each duplicate key."""
    entries = map_entries(field_map)
    keys = map_keys(field_map)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated_entries
    )


def get_json_field_types(field_map: Column, payload: Column) -> Column:
    """Return a (field, json_type) struct for each field in ``field_map``, the parsed form of ``payload``.

    Numbers are ``integer`` if written without a fraction or exponent, otherwise ``float``. Variants lose
    that distinction beyond 64 bits, so those rare values are checked against the raw payload.
    """

    def infer_json_type(name: Column, value: Column) -> Column:
        type_prefix = substring(schema_of_variant(value), 1, 3)
        raw_value = from_json(payload, MapType(STRING, STRING))[name]
        is_oversized_integer = (
            F.abs(value.try_cast("double")) >= 2.0**63
        ) & raw_value.rlike(r"\A-?[0-9]+\z")
        return coalesce(
            map_text_values(type_prefix, _JSON_TYPES),
            when(is_oversized_integer, "integer").otherwise("float"),
        )

    return transform(
        deduplicate_json_fields(field_map),
        lambda entry: struct(
            entry["key"].alias("field"),
            infer_json_type(entry["key"], entry["value"]).alias("json_type"),
        ),
    )


def to_json_object(*columns: Column) -> Column:
    """Serialize the given columns as a JSON object, preserving null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def to_json_compatible_columns(source_schema: StructType) -> list[Column]:
    """Convert each column to a JSON-compatible type: dates and timestamps to ISO strings, decimals to doubles.

    Raises ``TypeError`` for a type that JSON cannot represent, before any rows are read.
    """
    return [
        _to_json_compatible(quoted_col(field.name), field.dataType, field.name).alias(
            field.name
        )
        for field in source_schema
    ]


def _to_json_compatible(value: Column, data_type: DataType, column_name: str) -> Column:
    match data_type:
        case TimestampNTZType():
            return iso_text(value)
        case TimestampType():
            return iso_text(to_utc_ntz(value))
        case DateType() | NullType():
            return value.cast("string")
        case DecimalType():
            return value.cast("double")
        case NumericType() | BooleanType() | StringType():
            return value
        case ArrayType():
            return transform(
                value,
                lambda element: _to_json_compatible(
                    element, data_type.elementType, column_name
                ),
            )
        case MapType():
            string_keyed_map = transform_keys(
                value,
                lambda key, _: _to_json_compatible(
                    key, data_type.keyType, column_name
                ).cast("string"),
            )
            return transform_values(
                string_keyed_map,
                lambda _, map_value: _to_json_compatible(
                    map_value, data_type.valueType, column_name
                ),
            )
        case StructType():
            converted_fields = (
                _to_json_compatible(
                    value[field.name], field.dataType, column_name
                ).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*converted_fields))
    raise TypeError(
        f"column {column_name} has type {data_type.simpleString()}, which JSON records cannot hold"
    )

"""Schema inference for dumped tables, which have no declared schema.

Schema evolution is additive, so existing files stay readable:

* a new JSON field becomes a column of the narrowest type that fits nearly all its values;
* a field whose values no longer fit its column gets an additional column, such as ``price_decimal``;
* a field that has only been null is recorded with the type ``void``, and is stored once it has a non-null value.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_entries,
    posexplode,
    schema_of_variant,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import MapType

from viewlake.functions.payloads import deduplicate_json_fields
from viewlake.functions.times import parse_iso_time
from viewlake.schemas import DAY, INT, LONG, STRING, TIMESTAMP_NTZ, schema

# The fraction of a field's non-null values that must fit a type for the rest to be treated as malformed.
MIN_TYPE_MATCH_RATIO = 0.9
# A table with more fields than this is using data as field names. Fail rather than drop any of them.
MAX_JSON_FIELDS = 10_000
UNTYPED = "void"

# The columns that every typed table has in addition to the inferred ones.
FIXED_COLUMNS_SCHEMA = schema(
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    rescued=MapType(STRING, STRING),
    dump_date=DAY,
)
# The maximum number of digits before and after the decimal point for each decimal kind.
_DECIMAL_KINDS = {"money": (20, 2), "fraction": (20, 18), "huge": (38, 0)}
_VALUE_KINDS = (
    "boolean",
    "bigint",
    *_DECIMAL_KINDS,
    "double",
    "date",
    "timestamp_ntz",
    "string",
)
# The value kinds that each column type accepts, ordered from narrowest to widest type.
COMPATIBLE_KINDS = {
    UNTYPED: (),
    "boolean": ("boolean",),
    "bigint": ("bigint",),
    "decimal(22,2)": ("bigint", "money"),
    "decimal(38,18)": ("bigint", "money", "fraction"),
    "decimal(38,0)": ("bigint", "huge"),
    "double": ("bigint", "money", "fraction", "double"),
    "date": ("date",),
    "timestamp_ntz": ("date", "timestamp_ntz"),
    "string": _VALUE_KINDS,
}


@dataclass(frozen=True)
class TypedColumn:
    """An inferred column, its source JSON field (``member``), and the schema version that added it."""

    name: str
    member: str
    data_type: str
    schema_version: int


def classify_fields(fields: Column) -> Column:
    """Map each field of a parsed JSON object to its ``text`` and ``kind``, the narrowest type that fits the value."""

    def extract_type_and_text(_name: Column, value: Column) -> Column:
        return struct(
            schema_of_variant(value).alias("sql_type"),
            value.cast("string").alias("text"),
        )

    def classify_value(_name: Column, value: Column) -> Column:
        return struct(
            _infer_kind(value["sql_type"], value["text"]).alias("kind"),
            value["text"].alias("text"),
        )

    return transform_values(
        transform_values(
            map_from_entries(deduplicate_json_fields(fields)), extract_type_and_text
        ),
        classify_value,
    )


def _infer_kind(sql_type: Column, text: Column) -> Column:
    decimal_cases = (
        when(
            text.rlike(rf"\A-?[0-9]{{1,{integer_digits}}}(\.[0-9]{{0,{scale}}})?\z"),
            kind,
        )
        for kind, (integer_digits, scale) in _DECIMAL_KINDS.items()
    )
    return (
        when(sql_type == "BIGINT", "bigint")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(coalesce(sql_type, lit("VOID")) == "VOID", UNTYPED)
        .when(sql_type.startswith("DECIMAL"), coalesce(*decimal_cases, lit("string")))
        .when(sql_type == "DOUBLE", "double")
        .when(text.substr(5, 1) != "-", "string")
        .when(parse_iso_time(text).isNotNull(), "timestamp_ntz")
        .when(parse_iso_time(concat(text, lit("T00:00:00"))).isNotNull(), "date")
        .otherwise("string")
    )


def count_kinds(classified_rows: DataFrame) -> DataFrame:
    """Count the occurrences of each ``kind`` per JSON field, ``table_name`` and ``dump_date``."""
    return (
        classified_rows.select(
            "table_name",
            "dump_date",
            posexplode("members").alias("place", "member", "value"),
        )
        .groupBy("table_name", "dump_date", "member", "value.kind")
        .agg(F.count("*").alias("times"), F.max("place").alias("place"))
    )


def group_kinds_by_dump(kind_counts: DataFrame) -> list[dict[str, Counter]]:
    """Collect one table's :func:`count_kinds` into a dict per dump, in date order, with fields ordered by position."""
    if (
        field_count := kind_counts.select("member").distinct().count()
    ) > MAX_JSON_FIELDS:
        raise ValueError(
            f"{field_count} different members cannot be the columns of one table"
        )
    counts_by_dump: dict[date, dict[str, Counter]] = defaultdict(
        lambda: defaultdict(Counter)
    )
    for row in sorted(
        kind_counts.collect(), key=lambda row: (row.dump_date, row.place, row.member)
    ):
        counts_by_dump[row.dump_date][row.member][row.kind] = row.times
    return list(counts_by_dump.values())


def evolve(columns: list[TypedColumn], kinds: dict[str, Counter]) -> list[TypedColumn]:
    """Return ``columns`` followed by any new columns needed to fit ``kinds``, the value kind counts per field."""
    next_version = max((column.schema_version for column in columns), default=0) + 1
    evolved = list(columns)
    for field, kind_counts in kinds.items():
        existing_types = [
            column.data_type for column in columns if column.member == field
        ]
        if not (existing_types and _meets_match_ratio(existing_types, kind_counts)):
            data_type = next(
                candidate
                for candidate in COMPATIBLE_KINDS
                if _meets_match_ratio([candidate], kind_counts)
            )
            evolved = [
                column
                for column in evolved
                if (column.member, column.data_type) != (field, UNTYPED)
            ]
            evolved.append(
                TypedColumn(
                    _unique_column_name(field, data_type, evolved),
                    field,
                    data_type,
                    next_version,
                )
            )
    return evolved


def _meets_match_ratio(data_types: Iterable[str], kind_counts: Counter) -> bool:
    accepted_kinds = {
        kind for data_type in data_types for kind in COMPATIBLE_KINDS[data_type]
    }
    return sum(kind_counts[kind] for kind in accepted_kinds) >= MIN_TYPE_MATCH_RATIO * (
        kind_counts.total() - kind_counts[UNTYPED]
    )


def _unique_column_name(field: str, data_type: str, columns: list[TypedColumn]) -> str:
    """Return an unused column name for ``field``, ignoring case because Spark column names are case-insensitive."""
    used_names = {
        "",
        *FIXED_COLUMNS_SCHEMA.names,
        *(column.name.lower() for column in columns),
    }
    if field.lower() not in used_names:
        return field
    candidates = (
        f"{field}_{data_type.partition('(')[0]}" + (f"_{suffix}" if suffix > 1 else "")
        for suffix in count(1)
    )
    return next(name for name in candidates if name.lower() not in used_names)

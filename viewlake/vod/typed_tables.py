"""Build typed tables from the raw dumps, one row per message, with schema inference and schema evolution.

Values that match no column type for their JSON field are stored as text in the ``rescued`` map. Messages that are not
JSON objects are quarantined unchanged. Only numbers with an exponent or more than 38 digits are read as doubles.
"""

from collections.abc import Iterable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    posexplode,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from viewlake.feeds import VOD_TOPIC_TABLES
from viewlake.files import JsonStateFile
from viewlake.functions.numbers import total
from viewlake.functions.payloads import JSON_OBJECT_SCHEMA, parse_json_object
from viewlake.functions.text import quoted_col, map_text_values, utf8_text
from viewlake.functions.times import to_calendar_date
from viewlake.operators.frames import no_rows, union_all
from viewlake.runs import serialize_metrics, report, require_success, run_concurrently
from viewlake.schemas import BINARY, DAY, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from viewlake.scratch import materialized
from viewlake.sinks.merge import MergeTable, merge_by_upsert
from viewlake.sources.log import MESSAGE_ORDER_COLUMNS, deduplicate_messages
from viewlake.vod.dump_schemas import (
    FIXED_COLUMNS_SCHEMA,
    COMPATIBLE_KINDS,
    UNTYPED,
    TypedColumn,
    classify_fields,
    count_kinds,
    evolve,
    group_kinds_by_dump,
)

_COLUMN_SCHEMA = schema(
    name=STRING, member=STRING, data_type=STRING, schema_version=INT
)
_CATALOGUE_SCHEMA = schema(
    schema(
        table_name=STRING,
        column_name=STRING,
        member=STRING,
        data_type=STRING,
        schema_version=INT,
    ),
    schema(
        table_rows=LONG,
        filled_rows=LONG,
        rescued_rows=LONG,
        first_filled_at=TIMESTAMP_NTZ,
        quarantined_rows=LONG,
    ),
)
_QUARANTINE_SCHEMA = schema(
    table_name=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    msg_value=BINARY,
    dump_date=DAY,
)


def update_typed_tables(messages: DataFrame, location: str) -> DataFrame:
    """Evolve each table's schema, upsert the messages into ``<location>/<table>`` and return the column catalogue.

    Schemas evolve one dump at a time, in date order. Messages already in a table are not duplicated. A failure in
    one table is reported after the others finish.
    """
    spark = messages.sparkSession
    with (
        materialized(
            _parse_member_values(messages), partition_by=("table_name",)
        ) as parsed_df,
        materialized(count_kinds(parsed_df)) as kind_counts_df,
    ):
        valid_df = parsed_df.dropna(subset="members")
        malformed_df = parsed_df.filter(isnull("members"))
        quarantine_table(spark, location).merge(
            malformed_df.select(*_QUARANTINE_SCHEMA.names),
            merge_by_upsert(("table_name", *MESSAGE_ORDER_COLUMNS)),
        )

        def update_table(table: str) -> list[str]:
            path = f"{location}/{table}"
            table_filter = col("table_name") == table
            existing_columns = read_stored_columns(spark, path)
            columns = reduce(
                evolve,
                group_kinds_by_dump(kind_counts_df.filter(table_filter)),
                existing_columns,
            )
            if columns != existing_columns:
                _schema_metadata_file(spark, path).save(
                    [asdict(column) for column in columns]
                )
            typed_table(spark, path).merge(
                _to_typed_rows(valid_df.filter(table_filter), columns),
                merge_by_upsert(MESSAGE_ORDER_COLUMNS),
            )
            return [column.name for column in columns if column not in existing_columns]

        tables = sorted(
            table for (table,) in valid_df.select("table_name").distinct().collect()
        )
        require_success(
            report("update_typed_tables", run_concurrently(spark, tables, update_table))
        )
    return (
        describe_tables(spark, location, tables)
        if tables
        else no_rows(spark, _CATALOGUE_SCHEMA)
    )


def typed_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the typed table with its current schema. Newly added columns read as null in older files."""
    columns = (
        column
        for column in read_stored_columns(spark, path)
        if column.data_type != UNTYPED
    )
    inferred_schema = schema(
        **{column.name: DataType.fromDDL(column.data_type) for column in columns}
    )
    return MergeTable(
        spark, path, schema(inferred_schema, FIXED_COLUMNS_SCHEMA), ("dump_date",)
    )


def quarantine_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the quarantine table, which stores the raw messages that are not JSON objects."""
    return MergeTable(
        spark, f"{location}/quarantine", _QUARANTINE_SCHEMA, ("dump_date",)
    )


def read_stored_columns(spark: SparkSession, path: str) -> list[TypedColumn]:
    """Load the inferred columns of the table at ``path``, or an empty list if it has not been written yet."""
    return [
        TypedColumn(**entry)
        for entry in _schema_metadata_file(spark, path).load(default=[])
    ]


def describe_tables(
    spark: SparkSession, location: str, tables: Iterable[str]
) -> DataFrame:
    """List each table's columns with their types and their non-null, rescued and quarantined row counts."""
    row_count = col("rows")
    is_non_null = col("filled")[col("place")]
    quarantine_counts_df = (
        quarantine_table(spark, location).read().groupBy("table_name").count()
    )
    return (
        union_all(_count_fill_patterns(spark, location, table) for table in tables)
        .groupBy("table_name", *(f"column.{name}" for name in _COLUMN_SCHEMA.names))
        .agg(
            F.sum(row_count).alias("table_rows"),
            total(when(is_non_null, row_count)).alias("filled_rows"),
            total(
                when(array_contains("rescued", col("column.member")), row_count)
            ).alias("rescued_rows"),
            F.min(when(is_non_null, col("first_at"))).alias("first_filled_at"),
        )
        .withColumnRenamed("name", "column_name")
        .join(
            quarantine_counts_df.toDF("table_name", "quarantined_rows"),
            "table_name",
            "left",
        )
        .fillna({"quarantined_rows": 0})
    )


def _schema_metadata_file(spark: SparkSession, path: str) -> JsonStateFile:
    location, _, table = path.rpartition("/")
    return JsonStateFile(spark, f"{location}/_schemas/{table}")


def _parse_member_values(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and classify their JSON fields into ``members``, keeping ``msg_value`` for non-objects."""
    deduplicated_df = deduplicate_messages(
        messages.filter(col("topic").isin(*VOD_TOPIC_TABLES))
    )
    return deduplicated_df.withColumn(
        "sent", parse_json_object(utf8_text("msg_value"), JSON_OBJECT_SCHEMA)
    ).select(
        map_text_values(col("topic"), VOD_TOPIC_TABLES).alias("table_name"),
        *MESSAGE_ORDER_COLUMNS,
        to_calendar_date("msg_timestamp").alias("dump_date"),
        classify_fields(col("sent")).alias("members"),
        when(isnull("sent"), col("msg_value")).alias("msg_value"),
    )


def _to_typed_rows(parsed_df: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    def cast_field(column: TypedColumn) -> Column:
        value = col("members")[column.member]
        return when(
            value["kind"].isin(*COMPATIBLE_KINDS[column.data_type]),
            value["text"].try_cast(column.data_type),
        )

    compatible_keys = [
        f"{kind}:{column.member}"
        for column in columns
        for kind in (*COMPATIBLE_KINDS[column.data_type], UNTYPED)
    ]
    incompatible_fields = map_filter(
        "members",
        lambda name, value: ~concat_ws(":", value["kind"], name).isin(compatible_keys),
    )
    return parsed_df.withColumn(
        "rescued", transform_values(incompatible_fields, lambda _, value: value["text"])
    ).select(
        *MESSAGE_ORDER_COLUMNS,
        "rescued",
        "dump_date",
        *(
            cast_field(column).alias(column.name)
            for column in columns
            if column.data_type != UNTYPED
        ),
    )


def _count_fill_patterns(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Count rows by their combination of non-null and rescued fields, then explode to one row per column."""
    path = f"{location}/{table}"
    columns = read_stored_columns(spark, path)
    values = (
        lit(None) if column.data_type == UNTYPED else quoted_col(column.name)
        for column in columns
    )
    non_null_flags = array(*map(isnotnull, values)).cast("array<boolean>")
    exploded_columns = posexplode(
        from_json(lit(serialize_metrics(columns)), ArrayType(_COLUMN_SCHEMA))
    )
    return (
        typed_table(spark, path)
        .read()
        .groupBy(non_null_flags.alias("filled"), map_keys("rescued").alias("rescued"))
        .agg(count("*").alias("rows"), F.min("msg_timestamp").alias("first_at"))
        .select(
            "*",
            lit(table).alias("table_name"),
            exploded_columns.alias("place", "column"),
        )
    )

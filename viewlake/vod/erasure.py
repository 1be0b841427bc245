"""Erasure of VOD bronze rows that belong to accounts deleted from the source database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from viewlake.functions.payloads import cast_variant_strict, parse_json_object
from viewlake.operators.frames import create_metrics_df
from viewlake.operators.joins import lookup
from viewlake.runs import report, require_success, run_concurrently
from viewlake.schemas import (
    VARIANT,
    INGEST_DATE_SCHEMA,
    LONG,
    STRING,
    uniform_schema,
    schema,
)
from viewlake.scratch import materialized
from viewlake.vod.bronze import bronze_merge_table

# Maps each table with personal data to the JSON field that identifies a row's owner.
OWNER_FIELDS = {"users": "id"} | dict.fromkeys(
    ("profiles", "watchings", "user_subscriptions", "user_fav", "user_like"), "user_id"
)

_ERASURE_REPORT_SCHEMA = schema(
    schema(table_name=STRING),
    INGEST_DATE_SCHEMA,
    uniform_schema(
        (
            "rows_before",
            "rows_erased",
            "accounts_erased",
            "rows_without_owner",
            "rows_after",
        ),
        LONG,
    ),
)


def erase_deleted_accounts(accounts: DataFrame, path: str) -> DataFrame:
    """Delete rows whose owner matches no ``id`` in ``accounts``, and return audit counts per table and partition.

    Only the affected daily partitions are rewritten. Rows with no identifiable owner are kept. A failure is raised
    only after the other tables finish. Rerun the job after an interruption or a failure.
    """
    spark = accounts.sparkSession
    with materialized(
        accounts.select(col("id").alias("owner"), lit(True).alias("has_account"))
    ) as existing_accounts:
        tasks = run_concurrently(
            spark,
            OWNER_FIELDS,
            lambda table: _erase_from_table(existing_accounts.distinct(), path, table),
        )
    require_success(report("erase_deleted_accounts", tasks))
    return create_metrics_df(
        spark,
        _ERASURE_REPORT_SCHEMA,
        (stats for task in tasks for stats in task.result),
    )


def with_owner(df: DataFrame, table: str) -> DataFrame:
    """Add ``owner`` from the owner field (a JSON integer or digit string); ``users`` falls back to the message key."""
    field_name = OWNER_FIELDS[table]
    field_value = col("sent")[field_name]
    candidate_ids = [
        cast_variant_strict(field_value, "bigint"),
        _parse_numeric_id(cast_variant_strict(field_value, "string")),
    ]
    if table == "users":
        candidate_ids.append(_parse_numeric_id(col("kafka_key")))
    parsed = df.withColumn(
        "sent", parse_json_object(col("raw_json"), schema(**{field_name: VARIANT}))
    )
    return parsed.withColumn("owner", coalesce(*candidate_ids)).drop("sent")


def _parse_numeric_id(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def _erase_from_table(accounts: DataFrame, path: str, table: str) -> list[dict]:
    bronze = bronze_merge_table(accounts.sparkSession, path, table)
    bronze.recover()
    should_erase = isnotnull("owner") & isnull("has_account")

    def join_accounts(df: DataFrame) -> DataFrame:
        return lookup(with_owner(df, table), accounts, ["owner"])

    partitions = join_accounts(bronze.read()).groupBy(*INGEST_DATE_SCHEMA.names)
    partitions = partitions.agg(
        count("*").alias("rows_before"),
        count_if(should_erase).alias("rows_erased"),
        count_distinct(when(should_erase, col("owner"))).alias("accounts_erased"),
        count_if(isnull("owner")).alias("rows_without_owner"),
    ).collect()

    if affected_partitions := [row for row in partitions if row.rows_erased]:
        affected_rows = bronze.read_partitions(
            create_metrics_df(
                bronze.spark,
                INGEST_DATE_SCHEMA,
                (row.asDict() for row in affected_partitions),
            )
        )
        bronze.rewrite(
            join_accounts(affected_rows).filter(~should_erase),
            owned=[bronze.folder(*row[:3]) for row in affected_partitions],
        )
    remaining_counts = {
        row[:3]: row["count"]
        for row in bronze.read().groupBy(*INGEST_DATE_SCHEMA.names).count().collect()
    }
    return [
        {
            "table_name": table,
            **row.asDict(),
            "rows_after": remaining_counts.get(row[:3], 0),
        }
        for row in partitions
    ]

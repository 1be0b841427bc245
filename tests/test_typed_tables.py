"""Tests for schema inference and schema evolution on the dumps. The mistyped values are synthetic."""

import json
from collections import Counter
from datetime import date, timedelta

from tests.support import (
    NOON,
    connect_duckdb,
    make_df,
    make_message,
    collect_sorted_rows,
)
from viewlake.feeds import VOD_TABLES
from viewlake.sources.tables import read_table
from viewlake.vod.dump_schemas import TypedColumn, evolve
from viewlake.vod.typed_tables import typed_table, update_typed_tables


def test_new_field_gets_narrowest_type_that_fits_nearly_all_values():
    type_counts = {
        "id": Counter(bigint=99, string=1),
        "price": Counter(bigint=5, double=5),
        "seen": Counter(date=5, timestamp_ntz=5),
        "mixed": Counter(boolean=5, bigint=5),
    }
    assert [column.data_type for column in evolve([], type_counts)] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]


def test_colliding_column_names_get_type_suffix():
    columns = evolve(
        [TypedColumn("id", "id", "bigint", 1)],
        {"ID": Counter(bigint=1), "rescued": Counter(boolean=1)},
    )
    assert [(column.name, column.schema_version) for column in columns] == [
        ("id", 1),
        ("ID_bigint", 2),
        ("rescued_boolean", 2),
    ]


def test_schema_evolution_adds_columns_without_data_loss(spark, tmp_path):
    plan = {"price": 10, "since": "2026-01-01", "a.b": True}
    first_dump = [
        make_message(n, plan | {"id": n or "zero"}, "vod-subscriptions")
        for n in range(20)
    ]
    second_dump = [
        make_message(
            20,
            {"id": 20, "price": 9.5, "tags": ["x"]},
            "vod-subscriptions",
            at=NOON + timedelta(days=1),
        )
    ]
    for messages in (first_dump, second_dump, first_dump + second_dump):
        catalog_df = update_typed_tables(
            make_df(spark, "vod_log", messages), str(tmp_path)
        )

    catalog_columns = (
        "column_name",
        "data_type",
        "schema_version",
        "table_rows",
        "filled_rows",
        "rescued_rows",
    )
    assert collect_sorted_rows(catalog_df, *catalog_columns) == [
        ("a.b", "boolean", 1, 21, 20, 0),
        ("id", "bigint", 1, 21, 20, 1),
        ("price", "bigint", 1, 21, 20, 0),
        ("price_decimal", "decimal(22,2)", 2, 21, 21, 0),
        ("since", "date", 1, 21, 20, 0),
        ("tags", "string", 2, 21, 1, 0),
    ]
    by_offset = {
        row.msg_offset: row
        for row in typed_table(spark, f"{tmp_path}/subscriptions").read().collect()
    }
    assert (by_offset[0].id, by_offset[0].since, by_offset[0].rescued) == (
        None,
        date(2026, 1, 1),
        {"id": "zero"},
    )
    assert (by_offset[20].price, by_offset[20].price_decimal, by_offset[20].tags) == (
        None,
        9.5,
        '["x"]',
    )


def test_supports_arbitrary_field_names_and_tables_without_fields(spark, tmp_path):
    names = [
        "",
        "`",
        "a b",
        "members",
        "table_name",
        "row",
        "rows",
        "filled",
        "parts",
        "dump_date",
        "x",
        "X",
        "*",
    ]
    messages = [
        make_message(1, dict.fromkeys(names, 1), "vod-users"),
        make_message(1, {}, "vod-programs"),
    ]
    catalog_df = update_typed_tables(make_df(spark, "vod_log", messages), str(tmp_path))
    assert collect_sorted_rows(catalog_df, "table_name", "member", "filled_rows") == [
        ("users", name, 1) for name in sorted(names)
    ]


def test_preserves_wide_records_large_integers_null_fields_and_malformed_messages(
    spark, tmp_path
):
    wide_record = {f"member_{n}": n for n in range(503)} | {
        "serial": 10**22 + 1,
        "note": None,
        "rating": None,
    }
    values = [
        (wide_record, NOON),
        ('{"id":', NOON),
        ({"rating": 4}, NOON + timedelta(days=1)),
    ]
    messages_df = make_df(
        spark,
        "vod_log",
        2
        * [
            make_message(n, v, "vod-programs", at=ts)
            for n, (v, ts) in enumerate(values)
        ],
    )
    catalog = {
        row.column_name: row
        for row in update_typed_tables(messages_df, str(tmp_path)).collect()
    }

    assert catalog.keys() == wide_record.keys()
    assert {
        (row.table_rows, row.quarantined_rows, row.rescued_rows)
        for row in catalog.values()
    } == {(2, 1, 0)}
    types = [
        (catalog[name].data_type, catalog[name].schema_version)
        for name in ("serial", "note", "rating")
    ]
    assert types == [("decimal(38,0)", 1), ("void", 1), ("bigint", 2)]
    programs_df = typed_table(spark, f"{tmp_path}/programs").read()
    assert collect_sorted_rows(programs_df, "serial", "rating") == [
        (None, 4),
        (10**22 + 1, None),
    ]


def test_sample_dumps_round_trip_through_typed_tables(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    catalog_df = update_typed_tables(
        read_table(spark, data_dir, "vod_log"), str(tmp_path)
    )
    catalog_rows = catalog_df.collect()
    assert {row.table_name for row in catalog_rows} == set(VOD_TABLES)
    assert {
        row.data_type for row in catalog_rows if row.member in ("amount", "price")
    } == {"decimal(22,2)"}
    assert max(row.schema_version for row in catalog_rows) > 1

    source_messages = connect_duckdb(data_dir).sql(
        "SELECT msg_partition, msg_offset, msg_value FROM vod_log WHERE topic = 'vod-users'"
    )
    payloads = {
        (partition, offset): value
        for partition, offset, value in source_messages.fetchall()
    }
    users_df = typed_table(spark, f"{tmp_path}/users").read()
    assert {
        ("birth_date", "date"),
        ("created_at", "timestamp_ntz"),
        ("is_verified", "boolean"),
    } < set(users_df.dtypes)
    for row in users_df.collect():
        for field, value in json.loads(
            payloads[row.msg_partition, row.msg_offset]
        ).items():
            actual = (
                row[field].isoformat() if isinstance(row[field], date) else row[field]
            )
            assert actual == value or field in row.rescued

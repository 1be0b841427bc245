"""Tests for scalar column functions against hand-computed values. Malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import make_df
from viewlake.functions import numbers, payloads, text, times
from viewlake.schemas import DOUBLE, LONG, STRING, schema


def assert_maps_values(spark, sql_type: str, column_fn, expected: dict) -> None:
    input_df = make_df(spark, f"value {sql_type}", [(value,) for value in expected])
    results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert dict(zip(expected, results, strict=True)) == expected


def test_integer_parsing_accepts_signed_ascii_digits_within_64_bits(spark):
    expected = {"12": 12, " 12\t": 12, "+3": 3, "-0": 0, str(2**63 - 1): 2**63 - 1}
    rejected = dict.fromkeys([str(2**63), "12.0", "1e3", "1_000", "٣", "1 2", "", None])
    assert_maps_values(spark, "string", numbers.integer_in, expected | rejected)


def test_number_parsing_accepts_only_finite_decimals(spark):
    expected = {"12": 12.0, ".5": 0.5, "5.": 5.0, "1e-05": 1e-05, "\n-1.5E2 ": -150.0}
    rejected = dict.fromkeys(
        ["nan", "inf", "1e999", "12,5", "1.5.2", "1d", "0x10", ".", "", None]
    )
    assert_maps_values(spark, "string", numbers.number_in, expected | rejected)


def test_float_parsing_requires_decimal_point(spark):
    assert_maps_values(
        spark,
        "string",
        numbers.float_in,
        {"12.0": 12.0, "1.2e-05": 1.2e-05, "1e-05": None, "12": None},
    )


def test_device_label_ignores_case_and_spaces_but_not_tabs(spark):
    known = {"mobile": "Mobile", " TABLET ": "Tablette", "Desktop": "Desktop"}
    assert_maps_values(
        spark,
        "string",
        text.device_label,
        known | dict.fromkeys(["\tmobile", "smart tv", "", None], "Autre"),
    )


def test_place_name_trims_spaces_and_nulls_exact_placeholders(spark):
    expected = {
        " Port ": "Port",
        " (not set) ": None,
        "": None,
        "(NOT SET)": "(NOT SET)",
        "(none)": "(none)",
    }
    assert_maps_values(spark, "string", text.place_name, expected)


def test_utf8_decoding_replaces_invalid_bytes(spark):
    assert_maps_values(
        spark,
        "binary",
        text.utf8_text,
        {"clé".encode(): "clé", b"cl\xc3": "cl�", None: None},
    )


def test_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    # This time falls in a DST gap in the session time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    expected = {
        dst_gap_time: "2025-03-09T02:30:00",
        dst_gap_time.replace(microsecond=500): "2025-03-09T02:30:00.000500",
    }
    assert_maps_values(spark, "timestamp_ntz", times.iso_text, expected | {None: None})
    assert_maps_values(
        spark,
        "timestamp_ntz",
        times.hour_of,
        {dst_gap_time: dst_gap_time.replace(minute=0)},
    )


def test_invalid_timestamps_and_dates_parse_to_null(spark):
    invalid = dict.fromkeys(
        ["2026-02-30T00:00:00", "2026-02-01 10:00:00", "2026-02-01T10:00:00.1234567"]
    )
    valid = {"2026-02-01T10:00:00.5": datetime(2026, 2, 1, 10, 0, 0, 500_000)}
    assert_maps_values(spark, "string", times.parse_iso_time, valid | invalid)
    invalid = dict.fromkeys(["20250229", "2024-02-29", "20240229\n", "00000101", None])
    assert_maps_values(
        spark,
        "string",
        times.parse_compact_date,
        {"20240229": date(2024, 2, 29)} | invalid,
    )


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"n": 7, "x": 2, "s": "a"}': (7, 2.0, "a"),
        '{"n": 1.0, "x": "2", "s": 5}': (None, None, "5"),
        '{"n": [1], "x": 1e2, "s": true, "other": 1}': (None, 100.0, "true"),
        f'{{"n": {2**63}, "N": 1, "s": ""}}': (None, None, ""),
    }
    payload_schema = schema(n=LONG, x=DOUBLE, s=STRING)
    assert_maps_values(
        spark,
        "string",
        lambda value: payloads.parse_json_object(value, payload_schema),
        expected,
    )


def test_json_parsing_requires_a_single_well_formed_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        "{'n': 1}",
    ]
    expected = {' {"n": 1}\n': (1,), "{}": (None,)} | dict.fromkeys(invalid)
    assert_maps_values(
        spark,
        "string",
        lambda value: payloads.parse_json_object(value, schema(n=LONG)),
        expected,
    )


def test_json_serialization_keeps_all_columns_including_nulls(spark):
    ddl = "`a.b` int, day date, at timestamp, price decimal(6,2), name string, days array<date>, gone string"
    timestamp = datetime(2026, 1, 1, 5, tzinfo=UTC)
    row = (
        1,
        date(1969, 5, 20),
        timestamp,
        Decimal("39.90"),
        'é"\n',
        [date(2026, 1, 1)],
        None,
    )
    df = make_df(spark, ddl, [row])
    serialized = df.select(
        payloads.to_json_object(*payloads.to_json_compatible_columns(df.schema))
    ).first()[0]
    assert json.loads(serialized) == {
        "a.b": 1,
        "day": "1969-05-20",
        "at": "2026-01-01T05:00:00",
        "price": 39.9,
        "name": 'é"\n',
        "days": ["2026-01-01"],
        "gone": None,
    }


def test_unsupported_json_type_raises_with_column_name(spark):
    with pytest.raises(TypeError, match="photo"):
        payloads.to_json_compatible_columns(make_df(spark, "photo binary", []).schema)

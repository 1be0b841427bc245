"""Test data quality checks on logs and tables against hand-computed results. The malformed JSON is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support import NOON, make_df, make_message, collect_sorted_rows
from viewlake.logs import replays
from viewlake.vod import dumps, subscriptions
from viewlake.vod import quality as vod_quality
from viewlake.web import bronze, history, quality

VALID_JSON_PREFIX = '{"report_type": "events", "id": 1, "created_at": "2026-02-25T12:00:00", "eventCount": 3'
# An invalid escape, a valid object with a duplicate nested key, and trailing garbage after a spoofed end of payload.
EDGE_CASE_JSON = [
    VALID_JSON_PREFIX + r', "pagePath": "\u12", "device_type": "\u12"}',
    VALID_JSON_PREFIX + ', "sessions": {"a": 1, "a": 2}}',
    VALID_JSON_PREFIX + '},{"__payload_hash__": 0}] junk',
]


def test_json_object_validation_is_consistent_across_jobs(spark):
    messages_df = make_df(
        spark,
        "web_log",
        [make_message(offset, value) for offset, value in enumerate(EDGE_CASE_JSON)],
    )
    parsed_rows = collect_sorted_rows(
        bronze.parse_messages(messages_df),
        "kafka_offset",
        "report_type",
        "eventCount",
        "sessions",
    )
    assert parsed_rows == [
        (0, "unknown", None, None),
        (1, "events", 3, None),
        (2, "unknown", None, None),
    ]
    invalid_rows = collect_sorted_rows(
        quality.find_faulty_messages(messages_df), "msg_offset", "reason"
    )
    assert invalid_rows == [(0, "not_object"), (1, "bad_metric"), (2, "not_object")]
    watchings = collect_sorted_rows(
        dumps.validate_watchings(messages_df), "msg_offset", "reason"
    )
    assert watchings == [(0, "not_object"), (1, None), (2, "not_object")]
    is_sessions = col("field") == "sessions"
    assert collect_sorted_rows(
        quality.field_coverage(messages_df).filter(is_sessions)
    ) == [("events", "sessions", 1, 1, 1, "kept")]
    assert collect_sorted_rows(
        dumps.profile_payloads(messages_df).filter(is_sessions), "json_type", "share"
    ) == [("object", 1.0)]


def test_audit_counts_deliveries_and_distinct_messages_separately(spark):
    deliveries_df = make_df(
        spark,
        "web_log",
        [
            make_message(1, "{}", key=7),
            make_message(2, ""),
            make_message(2, ""),
            make_message(2, ""),
        ],
    )
    audit_df = replays.audit_deliveries(
        deliveries_df.withColumn("log_name", lit("web"))
    )
    assert collect_sorted_rows(audit_df) == [
        ("web", "web.events", NOON.date(), 4, 2, 1, 1, 0.5)
    ]


def test_landing_delay_uses_first_ingestion_of_each_message(spark):
    ingestions = [(1, 120), (1, 900), (2, 121), (3, 2)]
    rows = [
        {
            "kafka_offset": offset,
            "kafka_timestamp": NOON,
            "ingested_at": NOON + timedelta(0, delay_s),
        }
        for offset, delay_s in ingestions
    ]
    assert collect_sorted_rows(
        bronze.landing_delay(make_df(spark, "web_bronze", rows))
    ) == [(NOON, 3, 1, 81.0, 121.0)]


def test_refetched_row_counts_as_revised_only_if_sessions_changed(spark):
    fetches = [
        ("/a", "5"),
        ("/a", "9"),
        ("/a", "7"),
        ("/b", "2"),
        ("/b", "2"),
        ("/c", "1"),
    ]
    rows = [
        (i, ["20250110", page, "tv", "X", "s", "m"], [sessions] * 7)
        for i, (page, sessions) in enumerate(fetches)
    ]
    revisions_df = history.revisions(
        history.to_named_columns(make_df(spark, "history_rows", rows))
    )
    assert collect_sorted_rows(revisions_df) == [("2025-01", 3, 2, 1, 8.0, 10.0)]


def test_duplicate_detection_ignores_playbacks_with_neither_user_nor_device(spark):
    viewers = [(1, 9), (1, 9), (1, 8), (None, 9), (None, 9), (None, None), (None, None)]
    rows = [
        {"id": i, "user_id": user_id, "device_id": device_id, "created_at": NOON}
        for i, (user_id, device_id) in enumerate(viewers)
    ]
    duplicates_df = vod_quality.find_duplicate_playbacks(
        make_df(spark, "vod_watchings", rows)
    )
    assert collect_sorted_rows(duplicates_df, "id", "original_id") == [(1, 0), (4, 3)]


def test_playback_is_late_if_it_arrives_after_one_from_a_later_day(spark):
    rows = [
        {"id": i, "created_at": NOON.replace(day=day)}
        for i, day in enumerate([1, 3, 1, 2])
    ]
    late_stats = collect_sorted_rows(
        vod_quality.late_playbacks(make_df(spark, "vod_watchings", rows))
    )
    assert [row[1:] for row in late_stats] == [(2, 1, 0.5), (1, 1, 1.0), (1, 0, 0.0)]


def term(number: int, amount: str, user: int = 1) -> dict:
    date_range = {"start_date": date(2026, 2, 1), "end_date": date(2026, 2, 25)}
    return {
        "id": number,
        "user_id": user,
        "amount": Decimal(amount),
        "created_at": NOON,
    } | date_range


def test_double_charges_exclude_refunds_and_different_amounts(spark):
    subscriptions_df = make_df(
        spark,
        "vod_user_subscriptions",
        map(term, range(5), ["9", "9", "8", "-9", "-9"]),
    )
    assert collect_sorted_rows(
        subscriptions.find_double_charges(subscriptions_df), "id", "original_id"
    ) == [(1, 0)]


def test_allocates_revenue_by_watch_time_within_subscription_term(spark):
    subscriptions_df = make_df(
        spark,
        "vod_user_subscriptions",
        [term(1, "8"), term(2, "-4"), term(3, "5", user=2)],
    )
    contents_df = make_df(spark, "vod_contents", [(1, 10), (2, 20), (3, None)])
    playbacks = [
        (1, 100, 1),
        (1, 200, 25),
        (2, 100, 25),
        (2, 900, 26),
        (3, 900, 25),
        (2, -5, 25),
    ]
    rows = [
        {
            "user_id": 1,
            "content_id": content_id,
            "watched_s": watched_s,
            "created_at": NOON.replace(day=day),
        }
        for content_id, watched_s, day in playbacks
    ]
    assert collect_sorted_rows(
        subscriptions.revenue_by_program(
            subscriptions_df, make_df(spark, "vod_watchings", rows), contents_df
        )
    ) == [
        ("2026-02", None, 1, 5.0, 0.0),
        ("2026-02", 10, 2, 6.0, 3.0),
        ("2026-02", 20, 2, 2.0, 1.0),
    ]

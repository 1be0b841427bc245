"""Generate small input tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values often occur together.
All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import append_parquet_file, make_message
from viewlake.feeds import LIVE_REPORTS, VOD_TABLES, VOD_TOPIC_TABLES
from viewlake.schemas import WEB_COUNT_COLUMNS, WEB_RATE_COLUMNS

# Month ends, a leap day, reporting period boundaries, and New York daylight saving time transitions.
EDGE_CASE_DATES = [
    date.fromisoformat(day)
    for day in (
        "2023-12-31 2024-01-01 2024-02-29 2024-04-30 2024-05-01 2024-05-30 2024-05-31 2025-03-08 2025-03-09 "
        "2025-03-10 2025-11-02 2025-12-30 2026-01-01 2026-01-31 2026-02-27 2026-02-28 2026-03-01 2026-04-01"
    ).split()
]
SECONDS = [
    0,
    0,
    600,
    1200.000001,
    1800,
    3600,
    5400,
    9000.5,
    9000.5,
    43200.12,
    84600,
    86399.999999,
]
DEVICES = ["mobile", " Mobile ", "TABLET", "desktop", "\tmobile", "smart tv", "", None]
COUNTRIES = [
    "Valmoria",
    " Valmoria ",
    "valmoria",
    "Ülmark",
    "(not set)",
    " (not set) ",
    "(none)",
    "",
    None,
]
PAGES = [
    "/",
    "/",
    "/watch/a",
    "/watch/b",
    " /watch/a",
    "(not set)",
    " (not set) ",
    "(none)",
    "",
    None,
]
METRIC_TEXTS = [
    "3",
    "12",
    "0",
    "-4",
    "+3",
    " 12 ",
    "\t7\n",
    "12.0",
    ".5",
    "5.",
    "2.675",
    "1.2e-05",
    "1e-05",
    "1e3",
]
METRIC_TEXTS += [
    "nan",
    "inf",
    "12,5",
    "1.5.2",
    "1d",
    "0x10",
    "1_000",
    "٣",
    "9223372036854775808",
    "1.0e999",
    "",
    None,
]
WEB_STRING_VALUES = {
    "report_type": [
        "page_views",
        "page_views",
        "Page_Views",
        " events ",
        "events",
        "a/b=%41{c}*",
        " ",
        "",
        None,
    ],
    "date": [
        "20260228",
        "20260228",
        "20250309",
        "20250230",
        "020260228",
        "2026-01-30",
        "",
        None,
    ],
    "pagePath": PAGES,
    "pageTitle": ["Accueil", "Home", None],
    "country": COUNTRIES,
    "city": [None, None, "(not set)", " Port "],
    "deviceCategory": DEVICES,
    "eventName": [None, "Scroll", " scroll", "(NOT SET)"],
    "source": ["Seek", "seek ", None],
    "medium": ["cpc", "CPC", None],
}
OWNER_ID_FIELDS = ("id", "user_id")
EDGE_CASE_JSON_VALUES = [1.0, 12.5, "7", True, None, 2**63, -(2**70), [1], {"id": 1}]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}]',
]
MALFORMED_PAYLOADS += [
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    "{'id': 1}",
    "{}",
    r'{"id": 1, "city": "\u12"}',
]


class EdgeCaseTableGenerator:
    """Generate random rows for the input tables. Each generator method is named after its table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path, *table_names: str) -> str:
        tables = {}
        for name in table_names:
            source = name.replace("snapshot_", "vod_")
            tables[name] = (
                getattr(self, name)()
                if source == name
                else self.snapshots_of(tables[source])
            )
            append_parquet_file(output_dir, name, tables[name])
        return str(output_dir)

    def time(self, dates: list[date] = EDGE_CASE_DATES) -> datetime:
        return datetime.combine(self.pick(dates), datetime.min.time()) + timedelta(
            seconds=self.pick(SECONDS)
        )

    def mostly(self, default, alternatives=(None,), odds: float = 0.12):
        return self.pick(alternatives) if self.random.random() < odds else default

    def some_id(self, max_id: int) -> int | None:
        """Return a random nullable ID, skewed so that 1 is a hot key."""
        return self.mostly(self.mostly(self.random.randint(1, max_id), [1], 0.33))

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def deliveries(
        self, topics: list[str], count: int, make_payload, make_key
    ) -> list[dict]:
        offsets = self.random.sample(
            [*range(65_300, 65_800), *range(2**20 - 100, 2**20 + 100)], count
        )
        rows = []
        for offset in offsets:
            value = self.mostly(json.dumps(make_payload()), MALFORMED_PAYLOADS)
            timestamp = self.time(EDGE_CASE_DATES[7:10])
            rows.append(
                make_message(
                    offset,
                    value,
                    self.pick(topics),
                    self.random.randrange(3),
                    timestamp,
                    make_key(),
                )
            )
        return self.with_repeats(rows)

    def web_log(self) -> list[dict]:
        def make_payload() -> dict:
            fields = {
                name: self.pick(choices) for name, choices in WEB_STRING_VALUES.items()
            }
            fields |= {
                name: self.mostly(self.pick([0, 5, -2]), EDGE_CASE_JSON_VALUES, 0.06)
                for name in WEB_COUNT_COLUMNS
            }
            fields |= {
                name: self.mostly(self.pick([2.675, 0.00005, 1]), ["NaN", True], 0.06)
                for name in WEB_RATE_COLUMNS
            }
            fields |= {
                "report_type": self.mostly(fields["report_type"], [7, True], 0.05),
                "Country": "X",
            }
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.7
            }

        return self.deliveries(
            ["web.events"] * 9 + ["web.other"],
            500,
            make_payload,
            lambda: self.mostly(None, ["clé"]),
        )

    def vod_log(self) -> list[dict]:
        def make_payload() -> dict:
            if self.random.random() < 0.5:
                return {"id": 1, "title": self.pick(["A", "A", "B"])}
            fields = {
                name: self.mostly(self.some_id(14), EDGE_CASE_JSON_VALUES)
                for name in ("id", "user_id", "content_id")
            }
            invalid_timestamps = [
                "2026-02-30T00:00:00",
                "2026-02-01 10:00:00",
                "2026-02-01T24:00:00",
                "2026-02-01",
                5,
            ]
            return fields | {
                "created_at": self.mostly(
                    self.time().isoformat(),
                    [*invalid_timestamps, "2026-02-01T10:00:00.5"],
                    0.2,
                ),
                "watched_s": self.mostly(
                    self.pick([600, 1800, -1]), EDGE_CASE_JSON_VALUES
                ),
                "progress_pct": self.pick([39.0, 1e22, 5, "5", None]),
                "device_type": self.mostly(self.pick(DEVICES), [3]),
                "country": self.pick(COUNTRIES),
                "auto_renew": self.pick([True, False, None, "true"]),
            }

        topics = [*VOD_TOPIC_TABLES, *["vod-watchings"] * 6, "vod-debug", "VOD-USERS"]
        return self.deliveries(
            topics,
            680,
            make_payload,
            lambda: self.mostly(self.some_id(3), ["", " 1"], 0.05),
        )

    def saved_offsets(self) -> list[tuple]:
        raw_offsets = [
            "65500",
            " 65600\n",
            "5",
            "0",
            "9000000",
            "1048500",
            "65500.0",
            "-1",
            "1" * 19,
            "",
            None,
        ]
        vod_offsets = [
            (topic, partition, self.pick(raw_offsets))
            for topic in VOD_TOPIC_TABLES
            for partition in range(2)
        ]
        return [
            ("web.events", 0, "\t65500 "),
            ("web.events", 1, "70000"),
            ("retired", 0, "1"),
            *vod_offsets,
        ]

    def web_bronze(self) -> list[dict]:
        rows = {}
        for _ in range(400):
            ingested_at = self.time(EDGE_CASE_DATES[8:10])
            row = {
                name: self.mostly(self.pick(choices), odds=0.2)
                for name, choices in WEB_STRING_VALUES.items()
            }
            row |= {name: self.pick([0, 1, 5, -2, None]) for name in WEB_COUNT_COLUMNS}
            row |= {
                name: self.pick([2.675, 1.005, 0.285, -0.0, 0.3, float("nan"), None])
                for name in WEB_RATE_COLUMNS
            }
            row |= {
                "kafka_partition": self.pick([0, 1]),
                "kafka_offset": self.random.randrange(20),
            }
            row |= {
                "kafka_timestamp": self.time(EDGE_CASE_DATES[8:9]),
                "ingested_at": ingested_at,
            }
            row |= {
                "year": ingested_at.year,
                "month": ingested_at.month,
                "day": ingested_at.day,
            }
            rows[ingested_at, row["kafka_partition"], row["kafka_offset"]] = row
        return self.with_repeats(list(rows.values()))

    def vod_bronze(self) -> list[dict]:
        rows = {}
        for _ in range(400):
            owner_ids = {
                name: self.mostly(
                    self.some_id(45), [*EDGE_CASE_JSON_VALUES, "99", " 99", -1], 0.3
                )
                for name in OWNER_ID_FIELDS
            }
            ingested_at = self.time(EDGE_CASE_DATES[7:10])
            row = {
                "table_name": self.pick([*VOD_TABLES, "users", "Users"]),
                "ingested_at": ingested_at,
            }
            row |= {
                "kafka_partition": self.pick([0, 1]),
                "kafka_offset": self.random.randrange(4),
            }
            rows[*row.values()] = row | {
                "kafka_timestamp": self.time(EDGE_CASE_DATES[7:8]),
                "kafka_key": self.pick(["1", "77", "77\n", "", None]),
                "raw_json": self.mostly(json.dumps(owner_ids), MALFORMED_PAYLOADS, 0.2),
                **{
                    part: getattr(ingested_at, part)
                    for part in ("year", "month", "day")
                },
            }
        return self.with_repeats(list(rows.values()))

    def snapshots_of(self, source_rows: list[dict]) -> list[dict]:
        """Sample most of the source rows, occasionally changing the ID or snapshot date or nulling a column."""
        rows = []
        for row in source_rows:
            if row["created_at"] and self.mostly(True):
                snapshot_date = self.mostly(row["created_at"].date(), EDGE_CASE_DATES)
                overrides = self.mostly(
                    {}, [{name: None} for name in row if name != "id"]
                )
                rows.append(
                    row
                    | overrides
                    | {
                        "id": self.mostly(row["id"], [row["id"] + 10**9]),
                        "snapshot_date": snapshot_date,
                    }
                )
        return rows

    def damaged(self, values: list, odds: float) -> list | None:
        return self.mostly(
            self.mostly(values, [[*values, "surplus"]]), [None, [], values[:-1]], odds
        )

    def report_rows(self) -> list[tuple]:
        rows = []
        for poll_id in range(30):
            for name in self.random.sample(
                [*LIVE_REPORTS, "Events"], self.random.randint(1, 6)
            ):
                definition, polled_at = LIVE_REPORTS[name.lower()], self.time(
                    EDGE_CASE_DATES[8:10]
                )
                for row_no in range(self.random.randint(1, 8)):
                    dimensions = [
                        self.pick(WEB_STRING_VALUES.get(d, ["A", "a ", None]))
                        for d in definition.dimensions
                    ]
                    metrics = [
                        self.mostly(self.pick(METRIC_TEXTS), ["8"], 0.3)
                        for _ in definition.metrics
                    ]
                    values = self.damaged(dimensions, 0.02), self.damaged(metrics, 0.02)
                    rows.append((poll_id, name, row_no, polled_at, *values))
        return rows

    def history_rows(self) -> list[tuple]:
        rows = []
        metric_texts = [text for text in METRIC_TEXTS if text != str(2**63)]
        for row_id in range(600):
            day = self.pick(EDGE_CASE_DATES) + timedelta(
                weeks=self.mostly(0, range(8), 0.4)
            )
            date_text = self.mostly(
                f"{day:%Y%m%d}",
                ["20250230", "2025-03-09", " 20250309", "20250309\n", None],
            )
            dimensions = [
                date_text,
                *map(
                    self.pick,
                    (PAGES, DEVICES, COUNTRIES, ["S", " s", None], ["m", "M"]),
                ),
            ]
            metrics = [self.pick(metric_texts) for _ in range(7)]
            rows.append(
                (row_id, self.damaged(dimensions, 0.03), self.damaged(metrics, 0.03))
            )
        return rows + [
            (row_id + 600, dimensions, ["1"] * 7) for row_id, dimensions, _ in rows[:60]
        ]

    def landed_files(self) -> list[tuple]:
        paths = [
            "stats/stats_2024-05.json",
            "stats/stats_2024-02.json.tmp",
            "stats/stats_2025-03.JSON",
            "history/2024-05-01_2024-05-30/data.parquet",
            "history/2026-02-20_2026-02-25/data.parquet",
            "snapshots/users/2026-01-01/data.parquet",
            "snapshots/watchings/2026-02-27/data.parquet",
            "snapshots/watchings/2026-02-30/data.parquet",
            "snapshots/contents/2025-03-09/data.parquet",
            "snapshots/contents/2020-01-01/data.parquet",
        ]
        return [(path, 0, self.time()) for path in paths]

    def vod_watchings(self) -> list[dict]:
        return [
            {
                "id": i if i < 20 else i * 5_003 - 900_000,
                "user_id": self.some_id(40),
                "content_id": self.some_id(32),
                "device_id": self.mostly(self.random.randrange(2_000), [None, 1], 0.02),
                "device_type": self.pick(DEVICES),
                "origin": self.pick(["catégorie", ' a "b"\n\\', "", None]),
                "watched_s": self.mostly(
                    self.pick([600, 1800, 1800, 3600]),
                    [None, 0, -1, 86_400, 300_000],
                    0.2,
                ),
                "progress_pct": self.pick(
                    [Decimal("97.90"), Decimal("0.01"), Decimal("100.00"), None]
                ),
                "created_at": self.mostly(self.time()),
            }
            for i in range(700)
        ]

    def vod_users(self) -> list[dict]:
        return [
            {
                "id": user_id,
                "display_name": self.pick(['O"Brel\n', "نور", "", None]),
                "country": self.pick(COUNTRIES),
                "birth_date": self.mostly(date(1969, 5, 20)),
                "created_at": self.mostly(self.time()),
            }
            for user_id in range(1, 36)
        ]

    def vod_contents(self) -> list[dict]:
        return [
            {
                "id": content_id,
                "program_id": self.some_id(4),
                "category_id": self.some_id(26),
                "episode_no": self.mostly(self.pick([-1, 0, 1, 2, 3, 5_000, 9_000])),
                "title": self.pick(["A", "B", None]),
                "slug": self.pick(["a", "b", "c", None]),
                "kind": self.mostly(
                    self.pick(["episode", "film", "clip", "live"]), [None, "Film"]
                ),
                "is_premium": self.pick([True, True, False, None]),
                "created_at": self.mostly(self.time()),
            }
            for content_id in [*range(1, 30), 99]
        ]

    def vod_user_subscriptions(self) -> list[dict]:
        cyclic_previous_ids = {2: 2, 3: 4, 4: 5, 5: 3, 6: 5}
        rows = []
        for row_id in range(1, 150):
            start = self.pick(EDGE_CASE_DATES)
            end = start + timedelta(days=self.pick([-1, 0, 1, 29, 30, 400]))
            previous_id = self.pick(
                [None, None, row_id - 1, row_id - 1, row_id // 2, 999]
            )
            rows.append(
                {
                    "id": row_id,
                    "user_id": self.some_id(45),
                    "subscription_id": self.some_id(3),
                    "previous_id": cyclic_previous_ids.get(row_id, previous_id),
                    "amount": self.pick(
                        [Decimal("39.00"), Decimal("-14.90"), Decimal("0.00"), None]
                    ),
                    "auto_renew": self.pick([True, False, None]),
                    "start_date": self.mostly(start),
                    "end_date": self.mostly(end, [None, date.max], 0.06),
                    "created_at": self.mostly(self.time()),
                }
            )
        return rows

    def vod_category_category(self) -> list[tuple]:
        chain_edges = [(category_id, category_id + 1) for category_id in range(1, 12)]
        irregular_edges = [
            (3, 9),
            (12, None),
            (None, 20),
            (None, None),
            (21, 21),
            (14, 15),
            (15, 16),
            (16, 14),
            (16, 5),
        ]
        return self.with_repeats(
            [
                (child, parent, self.mostly(self.time()))
                for child, parent in chain_edges + irregular_edges
            ]
        )

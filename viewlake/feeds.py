"""Source feed definitions: analytics reports, message log topics and the date ranges they cover."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class ReportSpec:
    """Field names for the positional values in an analytics service response row."""

    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]


# Reports polled throughout the day, with fields in response order.
LIVE_REPORTS = {
    "page_views": ReportSpec(
        ("pagePath", "pageTitle"),
        ("screenPageViews", "activeUsers", "averageSessionDuration"),
    ),
    "user_traffic": ReportSpec(
        ("sessionSource", "sessionMedium"), ("sessions", "newUsers", "bounceRate")
    ),
    "device_info": ReportSpec(
        ("deviceCategory", "operatingSystem", "browser"), ("activeUsers", "sessions")
    ),
    "events": ReportSpec(("eventName",), ("eventCount", "eventCountPerUser")),
    "content_engagement": ReportSpec(
        ("pagePath",), ("userEngagementDuration", "engagedSessions", "scrolledUsers")
    ),
}

# Daily report used for the history backfill, with fields in response order.
HISTORY_REPORT = ReportSpec(
    ("date", "pagePath", "deviceCategory", "country", "sessionSource", "sessionMedium"),
    (
        "sessions",
        "activeUsers",
        "newUsers",
        "screenPageViews",
        "bounceRate",
        "averageSessionDuration",
        "eventCount",
    ),
)

# Maps analytics service field names to lake column names where they differ.
FIELD_ALIASES = {"sessionSource": "source", "sessionMedium": "medium"}

WEB_TOPIC = "web.events"

# Tables dumped from the VOD database, each to its own topic.
VOD_TABLES = (
    "watchings",
    "users",
    "profiles",
    "contents",
    "subscriptions",
    "user_subscriptions",
    "programs",
    "categories",
    "user_fav",
    "user_like",
)
VOD_TOPIC_TABLES = {"vod-" + table.replace("_", "-"): table for table in VOD_TABLES}
# Tables whose new rows are captured in the nightly snapshot.
SNAPSHOT_TABLES = ("watchings", "contents", "users")

# Inclusive date range of the web history backfill.
HISTORY_START = date(2024, 5, 1)
HISTORY_END = date(2026, 2, 28)

# Earliest date for which viewing statistics are retained.
VIEWING_START = date(2024, 1, 1)

# Default as-of timestamp for named queries, fixed so that results are reproducible.
AS_OF = datetime(2026, 3, 1, 6)

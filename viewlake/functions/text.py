"""String decoding, normalization and label mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    make_valid_utf8,
    trim,
    when,
)

# Placeholder strings that the sources use for missing values.
PLACEHOLDERS = ("(not set)", "")
PAGE_PLACEHOLDERS = ("(not set)", "", "(none)")

# French device labels displayed on the dashboards.
DEVICE_LABELS = {"mobile": "Mobile", "desktop": "Desktop", "tablet": "Tablette"}
OTHER_DEVICE_LABEL = "Autre"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD instead of failing the job."""
    return make_valid_utf8(
        (col(data) if isinstance(data, str) else data).cast("string")
    )


def lower_trim(text: Column | str) -> Column:
    """Lowercase ``text`` and trim surrounding spaces. Tabs and line breaks are preserved."""
    return lower(trim(text))


def null_if_in(text: Column, placeholders: tuple[str, ...]) -> Column:
    """Replace values that exactly match one of the placeholders with null."""
    return when(~text.isin(*placeholders), text)


def place_name(text: Column | str) -> Column:
    """Normalize a country or city name by trimming spaces and replacing placeholders with null."""
    return null_if_in(trim(text), PLACEHOLDERS)


def map_text_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small static mapping, returning null for unmapped values."""
    return create_map(
        *(lit(key_or_value) for pair in mapping.items() for key_or_value in pair)
    )[text]


def device_label(device: Column | str) -> Column:
    """Map a device type to its dashboard label, ignoring case and surrounding spaces."""
    return coalesce(
        map_text_values(lower_trim(device), DEVICE_LABELS), lit(OTHER_DEVICE_LABEL)
    )

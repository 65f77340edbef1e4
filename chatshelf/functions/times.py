"""Column expressions for message timestamps.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_UTC_OFFSET_HOURS = 3
TIME_FORMATS = ("iso", "month-first")

# Timestamp formats found in chat exports: ISO 8601 with or without an offset, and month-first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
ISO_WITH_OFFSET = rf"\A{_DATE}{_CLOCK}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
ISO_WITHOUT_OFFSET = rf"\A{_DATE}(?:{_CLOCK})?\z"
MONTH_FIRST = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})( \d\d:\d\d(?::\d\d)?)\z"


def parse_utc_time(text: Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse text to a UTC timestamp with the first matching format. Return null for no match or an invalid date.

    Each format is ``iso``, ``month-first``, or a Spark datetime pattern such as ``dd.MM.yyyy HH:mm``.
    Month and day names must be in English. Timestamps without an offset are treated as UTC.
    """
    text, parsers = F.trim(text), {
        "iso": _parse_iso_time,
        "month-first": _parse_month_first_time,
    }
    return F.coalesce(
        *(
            (
                parsers[fmt](text)
                if fmt in parsers
                else _parse_time_with_pattern(text, fmt)
            )
            for fmt in formats
        )
    )


def _parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, validating by regex because Spark's cast also accepts values like ``2024``."""
    with_offset = F.when(text.rlike(ISO_WITH_OFFSET), _parse_offset_time_to_utc(text))
    return with_offset.when(
        text.rlike(ISO_WITHOUT_OFFSET), text.try_cast("timestamp_ntz")
    )


def _parse_month_first_time(text: Column) -> Column:
    return F.when(
        text.rlike(MONTH_FIRST),
        F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2$4").try_cast("timestamp_ntz"),
    )


def _parse_time_with_pattern(text: Column, pattern: str) -> Column:
    """Parse with a Spark datetime pattern, defaulting to UTC so the session time zone and DST have no effect."""
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = F.concat(text, F.lit(" Z"))
        pattern = f"{pattern} X"
    since_epoch = F.unix_micros(F.try_to_timestamp(text, F.lit(pattern))) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def _parse_offset_time_to_utc(text: Column) -> Column:
    """Parse a timestamp ending in ``Z`` or an offset such as ``-05:30`` and convert it to UTC."""
    is_utc = text.endswith("Z")
    local_time = F.left(
        text, F.octet_length(text) - F.when(is_utc, 1).otherwise(6)
    ).try_cast("timestamp_ntz")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset_minutes = (
        F.when(is_utc, 0)
        .when(F.substring(text, -6, 1) == "-", -minutes)
        .otherwise(minutes)
    )
    return local_time - offset_minutes * F.expr("INTERVAL 1 MINUTE")


def shift_hours(timestamp: Column, hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Add a fixed number of hours. This is not a time zone conversion and ignores daylight saving time."""
    return timestamp + F.expr(f"INTERVAL {int(hours)} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole seconds. Unlike ``timestamp_diff``, this never uses the session time zone."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    origin = F.expr("TIMESTAMP_NTZ '0000-01-01'")
    return F.call_function(
        "div", seconds_between(origin, timestamp), F.lit(bucket_seconds)
    )

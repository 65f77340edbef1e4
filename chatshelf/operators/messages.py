"""Cleaning of raw chat messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.text import (
    CHAT_ALPHABET,
    keep_alphabet,
    strip_tags,
    strip_urls,
)
from chatshelf.functions.times import (
    LOCAL_UTC_OFFSET_HOURS,
    TIME_FORMATS,
    parse_utc_time,
    shift_hours,
)

CLEANED_SCHEMA = "id bigint, author string, content string, created_at timestamp_ntz"


def local_time(
    raw_time: Column,
    utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Parse an exported timestamp string into the chat's local time. Return null if parsing fails."""
    return shift_hours(parse_utc_time(raw_time, time_formats), utc_offset_hours)


def clean_messages(
    messages: DataFrame,
    alphabet: str = CHAT_ALPHABET,
    utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
    time_formats: Sequence[str] = TIME_FORMATS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Clean raw messages into ``(id, author, content, created_at)`` plus ``extra_cols``. Supports streaming.

    Messages containing only tags and links are dropped. Characters outside the alphabet are removed after that
    filter, so ``!!!`` is kept as an empty string: it still counts as activity and extends the author's session.
    """
    text = strip_urls(strip_tags(F.col("content")))
    return messages.filter(text != "").select(
        "id",
        "author",
        keep_alphabet(text, alphabet).alias("content"),
        local_time(F.col("created_at"), utc_offset_hours, time_formats).alias(
            "created_at"
        ),
        *extra_cols,
    )

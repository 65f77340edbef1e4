"""Per-chat configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chatshelf.functions.links import GIF_HOST
from chatshelf.functions.text import CHAT_ALPHABET
from chatshelf.functions.times import LOCAL_UTC_OFFSET_HOURS, TIME_FORMATS
from chatshelf.operators.messages import clean_messages
from chatshelf.operators.sentiment import CLASS_ORDER
from chatshelf.operators.sessions import (
    MIN_SESSION_WORDS,
    SESSION_GAP_SECONDS,
    SessionRule,
)
from chatshelf.operators.words import CHAT_STOP_WORDS


@dataclass(frozen=True)
class ChatSettings:
    """Settings shared by all chat jobs.

    If ``lexicon_file`` is not set, the ``profanity_lines`` table is used. ``authors`` restricts a batch job to those
    authors' messages. ``time_formats`` are tried in order (see ``functions.times``), and ``class_order`` gives the
    class label for each score of the sentiment model.
    """

    gif_host: str = GIF_HOST
    alphabet: str = CHAT_ALPHABET
    utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
    gap_seconds: int = SESSION_GAP_SECONDS
    wrap_days: bool = False
    min_words: int = MIN_SESSION_WORDS
    language: str = "russian"
    extra_stop_words: tuple[str, ...] = CHAT_STOP_WORDS
    lexicon_file: str | None = None
    authors: tuple[str, ...] | None = None
    time_formats: tuple[str, ...] = TIME_FORMATS
    class_order: tuple[str, ...] = CLASS_ORDER

    @property
    def rule(self) -> SessionRule:
        """The rule that determines when an inactivity gap ends a session."""
        return SessionRule(self.gap_seconds, self.wrap_days)

    def clean(self, messages_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Clean raw messages using this chat's alphabet and time settings, passing through ``extra_columns``."""
        return clean_messages(
            messages_df,
            self.alphabet,
            self.utc_offset_hours,
            self.time_formats,
            extra_columns,
        )


DEFAULTS = ChatSettings()

"""Sessionization: group each author's messages into sessions separated by inactivity gaps.

A window partitioned by author would put a high-volume author's entire history into one task. Instead,
time is bucketed into slots too short to contain a session boundary. Messages are pre-aggregated to
one small row per author and slot, and only those rows go through the window: about 26,000 a year
for a continuously active author, regardless of message volume.

Jobs that only need counts use *segments*, an author's messages in one slot, so even an arbitrarily long session is
distributed across tasks. Jobs that return session text use *time ranges* of complete sessions. In both cases the
message text is shuffled once.

A message with a null author or timestamp is an *orphan* and forms its own session.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatshelf.functions.text import has_min_words, word_count
from chatshelf.functions.times import seconds_between, time_bucket
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.operators.ranking import number_rows_per_group, top_rows
from chatshelf.runtime.partitioning import ROW_ID, get_shuffle_partitions, with_row_id
from chatshelf.runtime.scratch import materialize

SESSION_GAP_SECONDS = 1200
MIN_SESSION_WORDS = 4
SECONDS_PER_DAY = 86400

# A timeline is an author's timestamped messages (``_loner`` is empty) or one orphan (``_loner`` identifies it).
_TIMELINE_KEY = ["author", "_loner"]
_NON_ORPHAN_FILTER = "_loner = ''"
_SLOT_KEY = [*_TIMELINE_KEY, "_slot"]
SESSION_KEY = [*_TIMELINE_KEY, "session_no"]
SEGMENT_KEY = [*_SLOT_KEY, "session_no"]
TIME_RANGE_KEY = [*_TIMELINE_KEY, "_stretch"]

# Time ranges are hash-partitioned, so each task needs several to balance the load.
_TIME_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class SessionRule:
    """Inactivity rule that defines session boundaries.

    ``gap_seconds`` is the longest gap allowed within a session, in whole seconds. With ``wrap_days``,
    gaps are taken modulo one day, so one day and five minutes counts as five minutes.
    """

    gap_seconds: int = SESSION_GAP_SECONDS
    wrap_days: bool = False

    def __post_init__(self):
        if self.gap_seconds < 0:
            raise ValueError("gap_seconds must not be negative")

    def slot(self, timestamp: Column) -> Column:
        """Return the slot for a timestamp. Timestamps in the same slot always belong to the same session."""
        return time_bucket(timestamp, self.gap_seconds + 1)

    def opens_session(self, gap: Column) -> Column:
        """Return whether a new session starts after ``gap``, which is null for an author's first message."""
        effective_gap = gap % SECONDS_PER_DAY if self.wrap_days else gap
        return F.coalesce(effective_gap > self.gap_seconds, F.lit(True))


DEFAULT_RULE = SessionRule()


def is_orphan() -> Column:
    """Return whether a cleaned message has a null author or timestamp."""
    return F.expr("author IS NULL OR created_at IS NULL")


def with_message_spans(messages: DataFrame) -> DataFrame:
    """Add ``started_at``, ``n_messages`` and ``n_words``, treating each cleaned message as its own session."""
    spans = messages.selectExpr("*", "created_at AS started_at", "1L AS n_messages")
    return spans.withColumn("n_words", word_count(F.col("content")).cast("long"))


def _span_aggregates() -> list[Column]:
    return [
        F.expr("min(started_at) AS started_at"),
        F.expr("max(created_at) AS created_at"),
        F.expr("sum(n_messages) AS n_messages"),
        F.expr("sum(n_words) AS n_words"),
    ]


def _with_slot_key(spans: DataFrame, rule: SessionRule) -> DataFrame:
    """Add the slot key. ``_loner`` is unique per orphan, except for duplicates within one input partition."""
    orphan_key = F.when(
        is_orphan(), F.concat_ws("/", "id", F.spark_partition_id())
    ).otherwise("")
    return spans.withColumns(
        {"_loner": orphan_key, "_slot": rule.slot(F.col("started_at"))}
    )


def _slot_window() -> WindowSpec:
    return Window.partitionBy(*_TIMELINE_KEY).orderBy("_slot")


def _summarize_slots(keyed_spans: DataFrame) -> DataFrame:
    """Aggregate to one row per slot, with its totals and the preceding gap in ``_pause``."""
    previous_end = F.max("created_at").over(
        _slot_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = keyed_spans.groupBy(_SLOT_KEY).agg(*_span_aggregates())
    return slots.withColumn(
        "_pause", seconds_between(previous_end, F.col("started_at"))
    )


def _session_no(rule: SessionRule) -> Column:
    cumulative_window = _slot_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(rule.opens_session(F.col("_pause")).cast("long")).over(
        cumulative_window
    )


def _explode_orphan_duplicates(sessions: DataFrame, *count_cols: str) -> DataFrame:
    """Explode grouped orphan duplicates into one session each, dividing ``count_cols`` evenly among them."""
    n_copies = F.expr(f"if({_NON_ORPHAN_FILTER}, 1, int(n_messages))")
    per_copy_counts = {
        name: F.expr(f"{name} div _copies") for name in ("n_messages", *count_cols)
    }
    return sessions.withColumn(
        "_copies", F.explode(F.array_repeat(n_copies, n_copies))
    ).withColumns(per_copy_counts)


def merge_spans(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Merge the spans of single messages or existing sessions into sessions, without their text.

    Returns ``(author, started_at, created_at, n_messages, n_words)``, where ``created_at`` is the session end time.
    """
    slots = _summarize_slots(_with_slot_key(spans, rule)).withColumn(
        "session_no", _session_no(rule)
    )
    sessions = _explode_orphan_duplicates(
        slots.groupBy(SESSION_KEY).agg(*_span_aggregates()), "n_words"
    )
    return sessions.select(
        "author", "started_at", "created_at", "n_messages", "n_words"
    )


def compute_session_stats(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute session spans and sizes from cleaned messages, as in :func:`merge_spans`. No text is shuffled."""
    return merge_spans(with_message_spans(messages), rule)


def compute_session_stats_per_gap(
    messages: DataFrame, gaps: Sequence[int]
) -> DataFrame:
    """Compute ``(gap_seconds, n_messages, n_words)`` per session for several gap thresholds in a single pass."""
    slots = _summarize_slots(
        _with_slot_key(with_message_spans(messages), SessionRule(min(gaps)))
    )
    session_numbers = [
        F.struct(
            F.lit(gap).alias("gap_seconds"),
            _session_no(SessionRule(gap)).alias("session_no"),
        )
        for gap in sorted(set(gaps))
    ]
    slots_per_gap = slots.withColumn("_numbers", F.array(*session_numbers)).select(
        "*", F.inline("_numbers")
    )
    sessions = _explode_orphan_duplicates(
        slots_per_gap.groupBy(*SESSION_KEY, "gap_seconds").agg(*_span_aggregates()),
        "n_words",
    )
    return sessions.select("gap_seconds", "n_messages", "n_words")


def _assign_slots_to_sessions(messages: DataFrame, rule: SessionRule) -> DataFrame:
    """Map each non-orphan slot to its 1-based ``session_no`` and the session's end time, word count and slot count."""
    slots = _summarize_slots(
        _with_slot_key(with_message_spans(messages.filter(~is_orphan())), rule)
    )
    session_window = Window.partitionBy(SESSION_KEY)
    return slots.withColumn("session_no", _session_no(rule)).select(
        *SEGMENT_KEY,
        F.max("created_at").over(session_window).alias("session_end"),
        F.sum("n_words").over(session_window).alias("session_words"),
        F.count("*").over(session_window).alias("n_pieces"),
    )


def build_session_segments(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE, min_words: int = 0
) -> DataFrame:
    """Return the ``content`` of each message in sessions with at least ``min_words``, partitioned by segment.

    Each row has its ``SEGMENT_KEY``, a ``ROW_ID`` that orders it within the segment, and its session's segment count
    (``n_pieces``) and end time (``created_at``). A session's segments are ordered by ``_slot``. Scans the input twice.
    """
    keyed_messages = _with_slot_key(with_message_spans(messages), rule).select(
        *_SLOT_KEY, "created_at", "id", "content"
    )
    partitioned = with_row_id(
        keyed_messages.repartition(get_shuffle_partitions(messages), *_SLOT_KEY)
    )
    joined = partitioned.join(
        _assign_slots_to_sessions(messages, rule), _SLOT_KEY, "left"
    )
    return joined.filter(
        F.coalesce("session_words", word_count(F.col("content"))) >= min_words
    ).select(
        *_SLOT_KEY,
        F.coalesce("session_no", ROW_ID).alias("session_no"),
        F.coalesce("session_end", "created_at").alias("created_at"),
        F.coalesce("n_pieces", F.lit(1)).alias("n_pieces"),
        ROW_ID,
        "content",
    )


def cumulative_segment_window() -> WindowSpec:
    """Return a cumulative window over the words of each segment from :func:`build_session_segments`."""
    segment_window = Window.partitionBy(SEGMENT_KEY).orderBy(ROW_ID, "position")
    return segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def number_sessions(
    messages: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    columns: Sequence[str] = ("id", "author", "created_at"),
) -> DataFrame:
    """Return the selected ``columns`` and the ``session_no`` of each cleaned message, including orphans.

    An author's orphans are numbered after their other sessions, ordered by timestamp and ID. Messages
    with a null author are numbered as a single group.
    """
    joined = _with_slot_key(with_message_spans(messages), rule).join(
        _assign_slots_to_sessions(messages, rule), _SLOT_KEY, "left"
    )
    numbered = materialize(joined.select(*columns, "session_no"))
    session_offsets = materialize_if_large(
        numbered.groupBy("author").agg(F.max("session_no").alias("taken"))
    )
    order = [F.asc_nulls_last("created_at"), "id"]
    orphans = number_rows_per_group(
        numbered.filter("session_no IS NULL"), ["author"], order
    )
    orphans = lookup_join(orphans, session_offsets, "author").withColumn(
        "session_no", F.expr("coalesce(taken, 0) + place")
    )
    return numbered.filter("session_no IS NOT NULL").union(
        orphans.select(numbered.columns)
    )


def _with_time_range_key(
    messages: DataFrame, rule: SessionRule, n_messages: int | None
) -> DataFrame:
    """Add ``TIME_RANGE_KEY``, splitting large timelines at session boundaries into ranges of roughly equal size."""
    max_boundaries = _TIME_RANGES_PER_TASK * get_shuffle_partitions(messages)
    if n_messages is None:
        target_size = messages.selectExpr(f"count(*) div {max_boundaries} + 1").scalar()
    else:
        target_size = F.lit(n_messages // max_boundaries + 1)
    message_offset = F.sum("n_messages").over(_slot_window()) - F.col("n_messages")
    slots = _summarize_slots(
        _with_slot_key(with_message_spans(messages.filter(~is_orphan())), rule)
    )
    session_starts = slots.withColumn(
        "share", F.floor(message_offset / target_size)
    ).filter(rule.opens_session(F.col("_pause")))
    range_starts = (
        session_starts.filter("share > 0")
        .groupBy(*_TIMELINE_KEY, "share")
        .agg(F.min("started_at").alias("start"))
    )
    # Each boundary accounts for target_size messages, so there are at most max_boundaries in total.
    boundaries = range_starts.groupBy(_TIMELINE_KEY).agg(
        F.sort_array(F.collect_list("start")).alias("cuts")
    )

    keyed_messages = _with_slot_key(with_message_spans(messages), rule).join(
        F.broadcast(boundaries), _TIMELINE_KEY, "left"
    )
    keyed_messages = keyed_messages.select(
        *_TIMELINE_KEY,
        F.lit(0).alias("_stretch"),
        "cuts",
        "created_at",
        "id",
        "content",
    )
    # Binary search for the number of boundaries at or before each message's timestamp.
    for power in reversed(range(max_boundaries.bit_length())):
        step = f"if(get(cuts, _stretch + {2**power - 1}) <= created_at, {2**power}, 0)"
        keyed_messages = keyed_messages.withColumn(
            "_stretch", F.expr(f"_stretch + {step}")
        )
    return keyed_messages.drop("cuts")


def session_aggregates() -> list[Column]:
    """Return aggregates for a session's space-joined ``content``, start and end times, and message count."""
    return [
        F.expr(
            "array_join(sort_array(collect_list(struct(created_at, id, content))).content, ' ') AS content"
        ),
        F.expr("min(created_at) AS started_at"),
        F.expr("max(created_at) AS created_at"),
        F.expr("count(*) AS n_messages"),
    ]


def merge_sessions(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE, n_messages: int | None = None
) -> DataFrame:
    """Return one row per session, with its ``TIME_RANGE_KEY`` and :func:`session_aggregates`.

    The output is partitioned by that key, so word-level steps that preserve it need no shuffle. Scans the input
    timestamps twice. Passing ``n_messages`` avoids an extra pass to count rows; its value only affects load balancing.
    """
    time_range_window = Window.partitionBy(TIME_RANGE_KEY).orderBy("created_at")
    is_session_start = is_orphan() | rule.opens_session(
        seconds_between(
            F.lag("created_at").over(time_range_window), F.col("created_at")
        )
    )
    cumulative_window = time_range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = _with_time_range_key(messages, rule, n_messages).repartition(
        get_shuffle_partitions(messages), *TIME_RANGE_KEY
    )
    numbered = partitioned.withColumn("opens", is_session_start).withColumn(
        "session_no", F.count_if("opens").over(cumulative_window)
    )
    return (
        numbered.groupBy(*TIME_RANGE_KEY, "session_no")
        .agg(*session_aggregates())
        .drop("session_no")
    )


def drop_short_sessions(
    sessions: DataFrame, min_words: int = MIN_SESSION_WORDS
) -> DataFrame:
    """Drop merged sessions with fewer than ``min_words`` words."""
    return sessions.filter(has_min_words(F.col("content"), min_words))


def get_latest_sessions(
    messages: DataFrame, limit: int, rule: SessionRule, min_words: int
) -> DataFrame:
    """Return ``(place, author, content, created_at)`` for the latest sessions with at least ``min_words``.

    Ties on end time are broken by author, then content. Author and time uniquely identify a non-orphan
    session, so text is only concatenated for the latest ones.
    """
    order = [F.desc_nulls_last("created_at"), F.asc_nulls_last("author")]
    columns = ["author", "content", "created_at"]
    non_orphans = messages.filter(~is_orphan())
    latest_stats = (
        compute_session_stats(non_orphans, rule)
        .filter(F.col("n_words") >= min_words)
        .orderBy(order)
        .limit(limit)
    )
    spans = F.broadcast(
        latest_stats.selectExpr("author", "started_at AS since", "created_at AS until")
    )
    session_messages = non_orphans.join(spans, "author").filter(
        F.col("created_at").between(F.col("since"), F.col("until"))
    )
    sessions = (
        session_messages.groupBy("author", "until")
        .agg(*session_aggregates())
        .select(columns)
    )
    orphans = drop_short_sessions(messages.filter(is_orphan()), min_words).select(
        columns
    )
    return top_rows(sessions.union(orphans), [*order, "content"], limit).select(
        "place", *columns
    )

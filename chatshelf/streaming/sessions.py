"""Incremental sessionization and activity counts with support for late-arriving messages.

A late message can extend a session at either end, fall within it or merge two sessions. Each batch therefore
loads the stored spans adjacent to its messages, merges them with those messages, and replaces them with
the resulting sessions. Spark's ``session_window`` would require a watermark and drop late data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators.activity import add_session_hour
from chatshelf.operators.messages import CLEANED_SCHEMA
from chatshelf.operators.sessions import (
    SessionRule,
    is_orphan,
    merge_spans,
    session_aggregates,
    with_message_spans,
)
from chatshelf.runtime.scratch import materialize, materialize_with_metrics
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.stored_table import StoredTable
from chatshelf.streaming.job import IncrementalJob

_SPAN_KEY = ["author", "started_at"]
_SPAN_SCHEMA = "author string, started_at timestamp_ntz, created_at timestamp_ntz, n_messages bigint, n_words bigint"
_SESSION_COLUMNS = ["author", "content", "started_at", "created_at", "n_messages"]


def _incremental_rule(settings: ChatSettings) -> SessionRule:
    if settings.wrap_days:
        raise ValueError(
            "With wrap_days a message can change sessions any distance away; use the batch jobs"
        )
    return settings.rule


def _stage_batch(messages: DataFrame, rule: SessionRule) -> tuple[DataFrame, Column]:
    """Return the materialized batch and a predicate for stored sessions within the session gap of its time range.

    Sessions only grow, so if a span matches the predicate, any span that supersedes it also matches.
    """
    margin = F.expr(f"INTERVAL {rule.gap_seconds + 1} SECONDS")
    bounds = {
        "earliest": F.min("created_at") - margin,
        "latest": F.max("created_at") + margin,
    }
    staged, metrics = materialize_with_metrics(
        messages, **{name: expr.cast("string") for name, expr in bounds.items()}
    )
    earliest, latest = (F.lit(metrics[name]).cast("timestamp_ntz") for name in bounds)
    return staged, (F.col("created_at") >= earliest) & (F.col("started_at") <= latest)


def _explode_span_slots(rule: SessionRule, margin: int = 0) -> Column:
    first_slot = rule.slot(F.col("started_at"))
    last_slot = rule.slot(F.col("created_at"))
    return F.explode(F.sequence(first_slot - margin, last_slot + margin)).alias("slot")


def _find_adjacent_sessions(
    table: StoredTable, messages: DataFrame, time_filter: Column, rule: SessionRule
) -> DataFrame:
    """Return stored sessions that overlap or are adjacent to a time slot with a new message from the same author."""
    if table.is_new():
        return table.read()
    stored = table.changes(near=messages).filter(time_filter | F.col("_deleted"))
    slots = messages.select(
        "author", rule.slot(F.col("created_at")).alias("slot")
    ).distinct()
    matched = stored.select(*_SPAN_KEY, _explode_span_slots(rule, margin=1)).join(
        slots, ["author", "slot"], "left_semi"
    )
    return materialize(table.current_rows(stored.join(matched, _SPAN_KEY, "left_semi")))


def _compute_span_changes(
    table: StoredTable, incoming: DataFrame, time_filter: Column, rule: SessionRule
) -> DataFrame:
    """Return the changes for timestamped message spans: tombstones for affected sessions, plus the merged sessions."""
    affected = _find_adjacent_sessions(table, incoming, time_filter, rule)
    merged = merge_spans(incoming.unionByName(affected, allowMissingColumns=True), rule)
    return affected.withColumn("_deleted", F.lit(True)).union(
        merged.select(*affected.columns, F.lit(False))
    )


class SessionStore(IncrementalJob):
    """Store merged sessions as time spans alongside an append-only message table.

    Each batch writes its messages and one or two rows per affected session, regardless of session length.
    Session text is assembled on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: ChatSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.rule = _incremental_rule(settings)
        self.messages = self._table("messages", CLEANED_SCHEMA)
        self.sessions = self._table("sessions", _SPAN_SCHEMA, _SPAN_KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.settings.clean(df)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        staged, time_filter = _stage_batch(batch_df, self.rule)
        self.messages.commit(batch_id, staged)
        incoming = with_message_spans(staged.filter(~is_orphan()))
        self.sessions.commit(
            batch_id,
            _compute_span_changes(self.sessions, incoming, time_filter, self.rule),
        )

    def result(self) -> DataFrame:
        """Return the sessions that have both an author and a timestamp."""
        slots = self.sessions.read().select(
            "author",
            F.col("started_at").alias("session"),
            _explode_span_slots(self.rule),
        )
        messages = self.messages.read().withColumn(
            "slot", self.rule.slot(F.col("created_at"))
        )
        by_session = messages.join(slots, ["author", "slot"]).groupBy(
            "author", "session"
        )
        return by_session.agg(*session_aggregates()).select(_SESSION_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return orphan messages, which cannot be sessionized because their author or timestamp is missing."""
        return self.messages.read().filter(is_orphan())

    def all_sessions(self) -> DataFrame:
        """Return :meth:`result` plus a single-message session for each orphan message."""
        return self.result().union(
            with_message_spans(self.set_aside()).select(_SESSION_COLUMNS)
        )


class HourlyActivity(IncrementalJob):
    """Count sessions per author and hour of day, storing each session's span and size but not its text."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: ChatSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.rule = _incremental_rule(settings)
        self.spans = self._table("spans", _SPAN_SCHEMA, _SPAN_KEY)
        schema = "author string, hour_of_day int, sessions bigint"
        self.counts = self._table("counts", schema, ["author", "hour_of_day"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_message_spans(self.settings.clean(df)).drop("content")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        staged, time_filter = _stage_batch(batch_df, self.rule)
        changes = materialize(
            _compute_span_changes(
                self.spans, staged.filter(~is_orphan()), time_filter, self.rule
            )
        )
        eligible_changes = add_session_hour(
            changes.filter(F.col("n_words") >= self.settings.min_words)
        )
        deltas = eligible_changes.groupBy(self.counts.keys).agg(
            F.expr("sum(if(_deleted, -1, 1)) AS sessions")
        )
        # Commit counts first: after a failure between commits, a retry derives the same changes from the stored spans.
        self.counts.add_totals(batch_id, deltas)
        self.spans.commit(batch_id, changes)

    def result(self) -> DataFrame:
        return self.counts.read()

"""Parallel text file reader with support for multiline records.

Tasks read their input splits as numbered lines. Whether a line continues a record depends on all preceding lines, but
each split's state transition fits in two bits. One summary row per split is therefore enough to resolve its starting
state. Lines that complete an earlier split's record move to that split in the same shuffle that assembles the records.
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chatshelf.functions.arrays import collect_in_order
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize, materialize_with_metrics

_SPLIT_KEY = ["file", "split"]
# Whole splits are hash-partitioned, so use extra partitions to reduce skew from collisions.
_TASKS_PER_SHUFFLE_PARTITION = 4


def read_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file``, ``split`` offset and ``line_no`` sort key.

    ``encoding`` must be UTF-8, UTF-16 or a single-byte encoding. Invalid UTF-8 bytes are passed through unchanged.
    """
    codec_name = codecs.lookup(encoding).name
    if codec_name.startswith("utf-16"):
        return _read_utf16(spark, path, codec_name)
    lines = _read_raw_lines(spark, path, "\n")
    if codec_name.startswith("utf-8"):
        return lines
    latin1, target = (
        bytes(range(256)).decode(codec, "replace") for codec in ("latin-1", codec_name)
    )
    if len(target) != len(latin1) or target[:128] != latin1[:128]:
        raise ValueError(f"Cannot read files in {encoding}")
    text = F.decode(F.col("line").cast("binary"), "ISO-8859-1")
    return lines.withColumn(
        "line",
        text if target == latin1 else F.translate(text, latin1[128:], target[128:]),
    )


def join_wrapped_lines(
    lines: DataFrame, opens: Column, continues: Column, closes: Column, line_sep: str
) -> DataFrame:
    """Assemble multiline records by concatenating their opening, continuation and closing lines.

    A line matching ``continues`` must not match ``opens`` or ``closes``. If any other line or EOF interrupts a record,
    its lines stay separate, so a malformed record cannot corrupt others. ``is_first`` marks each file's first line.
    """
    flagged = lines.withColumns(
        {"opens": opens, "closes": closes, "ends_run": ~continues}
    )
    flagged, metrics = materialize_with_metrics(flagged, n_opening=F.count_if("opens"))
    with_boundaries = flagged.join(
        materialize(_find_split_boundaries(flagged)), _SPLIT_KEY
    )
    with_boundaries = with_boundaries.withColumn(
        "is_first", F.expr("split = 0 AND line_no = first_line_no")
    )
    if not metrics["n_opening"]:
        return with_boundaries.select(*_SPLIT_KEY, "line_no", "line", "is_first")

    # Move each split's leading lines to the split where their record began, so every group starts on a record boundary.
    aligned = with_boundaries.withColumn(
        "home", F.expr("if(line_no <= head_end, head_home, split)")
    )
    aligned = aligned.repartition(
        get_shuffle_partitions(lines) * _TASKS_PER_SHUFFLE_PARTITION, "file", "home"
    )
    line_window = Window.partitionBy("file", "home").orderBy("split", "line_no")
    run_window = Window.partitionBy("file", "home", "run_no")
    # A run is either a standalone line or an opening line with its continuation and closing lines, if any.
    runs = (
        _with_open_state(aligned, line_window, *_open_state_transition())
        .withColumn("is_closing", F.expr("was_open AND closes"))
        .withColumn(
            "run_no",
            F.count_if(F.expr("NOT was_open OR (ends_run AND NOT closes)")).over(
                line_window
            ),
        )
        .withColumn(
            "apart", F.when(~F.bool_or("is_closing").over(run_window), F.col("line_no"))
        )
    )
    records = runs.groupBy("file", "home", "run_no", "apart").agg(
        F.min(F.when(F.col("split") == F.col("home"), F.col("line_no"))).alias(
            "line_no"
        ),
        F.array_join(
            collect_in_order(F.col("line"), "split", "line_no"), line_sep
        ).alias("line"),
        F.bool_or("is_first").alias("is_first"),
    )
    return records.selectExpr("file", "home AS split", "line_no", "line", "is_first")


def _open_state_transition() -> tuple[Column, Column]:
    """Return a line's effect on the open-record state: the value it sets, if any, and whether it toggles the state."""
    return F.expr("if(ends_run AND NOT (opens AND closes), opens, NULL)"), F.expr(
        "opens AND closes"
    )


def _with_open_state(
    df: DataFrame, window: WindowSpec, set_value: Column, toggles: Column
) -> DataFrame:
    """Add ``is_open`` and ``was_open``, the state after and before each row. The initial state is closed."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_parity = df.withColumn(
        "is_turned", F.count_if(toggles).over(cumulative) % 2 == 1
    )
    base_state = F.coalesce(
        F.last(set_value != F.col("is_turned"), ignorenulls=True).over(cumulative),
        F.lit(False),
    )
    with_state = with_parity.withColumn("is_open", base_state != F.col("is_turned"))
    return with_state.withColumn(
        "was_open", F.lag("is_open", default=False).over(window)
    )


def _find_split_boundaries(flagged: DataFrame) -> DataFrame:
    """Return each split's first line number and, for a carried-over record, its last line and originating split."""
    set_value, toggles = _open_state_transition()
    event_line_no = F.when(F.col("ends_run"), F.col("line_no"))
    splits = flagged.groupBy(_SPLIT_KEY).agg(
        F.min("line_no").alias("first_line_no"),
        F.min(event_line_no).alias("first_event"),
        F.min_by("closes", event_line_no).alias("first_closes"),
        F.max(F.when(set_value.isNotNull(), F.col("line_no"))).alias("set_at"),
        F.max_by(set_value, F.when(set_value.isNotNull(), F.col("line_no"))).alias(
            "set_to"
        ),
        F.collect_list(F.when(toggles, F.col("line_no"))).alias("turns_at"),
    )
    is_toggled = F.expr(
        "size(filter(turns_at, turn -> turn > coalesce(set_at, -1))) % 2 = 1"
    )
    window = Window.partitionBy("file").orderBy("split")
    splits = _with_open_state(
        splits,
        window,
        F.col("set_to") != is_toggled,
        F.col("set_to").isNull() & is_toggled,
    )
    origin_split = F.max(F.when(F.col("first_event").isNotNull(), F.col("split")))
    # A split with only continuation lines is reassigned entirely, provided a later split closes the record.
    head_end = F.coalesce("first_event", F.lit(2**63 - 1))
    closes_next = F.last("first_closes", ignorenulls=True).over(
        Window.partitionBy("file").orderBy(F.desc("split"))
    )
    return splits.select(
        *_SPLIT_KEY,
        "first_line_no",
        F.when(F.col("was_open") & closes_next, head_end).alias("head_end"),
        origin_split.over(window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "head_home"
        ),
    )


def _read_raw_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    )


def _read_utf16(spark: SparkSession, path: str, codec_name: str) -> DataFrame:
    """Read UTF-16 lines. All files must share one byte order, inferred from the first file's BOM or the codec name."""
    head = spark.read.text(path).select(F.col("value").cast("binary")).first()
    is_little_endian = codec_name.endswith("le") or (
        head is not None and head.value.startswith(codecs.BOM_UTF16_LE)
    )
    line_sep, charset = (
        ("\n\0", "UTF-16LE") if is_little_endian else ("\0\n", "UTF-16BE")
    )
    # The two-byte line feed pattern can also match across two adjacent characters, producing odd-length fragments.
    is_odd = F.octet_length("line") % 2 == 1
    lines = join_wrapped_lines(
        _read_raw_lines(spark, path, line_sep), is_odd, ~is_odd, is_odd, line_sep
    )
    return lines.select(
        *_SPLIT_KEY,
        "line_no",
        F.decode(F.col("line").cast("binary"), charset).alias("line"),
    )

"""Tests for streaming profanity rates with a dictionary too large to broadcast. All test data is synthetic."""

from datetime import date

import pytest

from chatshelf.streaming.job import read_table_stream
from chatshelf.streaming.tone import ProfanityRates
from tests.helpers import assert_same_rows, make_message, settings_of, write_table

LEMMAS = {
    "cats": "cat",
    "darned": "Darn!",
    "heck": "hack",
    "thee": "the",
    "was": "be",
    "gonna": "go to",
    "dash": "-",
    "darnit": "darn the darn",
    "rats": None,
    "unknown": None,
}
TABLES = {
    "word_forms": [
        *((word, 1, lemma) for word, lemma in LEMMAS.items()),
        ("cats", 2, "darn"),
        *((f"form{i}", 1, f"lemma{i}") for i in range(20_000)),
    ],
    "stop_words": [("the", "russian"), ("was", "russian"), ("drat", "russian")],
    "profanity_lines": [("darn",), ("heck",), ("rats",), ("drat",)],
}


def run_stream(spark, base_dir, messages, broadcast_limit):
    for table_name, rows in TABLES.items():
        write_table(base_dir / "data", table_name, rows)
    write_table(base_dir / "arrivals", "messages", messages)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        job = ProfanityRates(spark, f"{base_dir}/job", f"{base_dir}/data")
        query = job.start(read_table_stream(spark, f"{base_dir}/arrivals", "messages"))
        query.awaitTermination()
    return job, query


def test_words_are_counted_without_being_shuffled(spark, tmp_path, capsys):
    _, query = run_stream(
        spark, tmp_path, [make_message(1, "ann", "darned cats", "2024-01-01")], "32k"
    )
    query.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(author" in plan
    assert "Exchange hashpartitioning(word" not in plan


def test_batch_writes_one_file_per_partition(spark, tmp_path):
    days = [f"2024-01-{day}" for day in range(10, 30)]
    messages = [
        make_message(i, f"user{i // 20}", "darn", day)
        for i, day in enumerate(days * 10)
    ]
    job, _ = run_stream(spark, tmp_path, messages, "32k")
    partition_dirs = [
        file.parent for file in tmp_path.glob("job/days/*/key_bucket=*/*.parquet")
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1
    assert job.result().count() == len(messages)


@pytest.mark.parametrize("broadcast_limit", ["32k", "-1"])
def test_counts_handle_lemma_and_message_edge_cases(spark, tmp_path, broadcast_limit):
    word_and_hit_counts = {
        "cats form7 unknown": (3, 0),
        "DARNED": (1, 1),
        "heck": (1, 0),
        "thee": (0, 0),
        "was": (1, 0),
        "gonna": (2, 0),
        "dash": (0, 0),
        "darnit": (2, 2),
        "rats": (1, 1),
        "drat": (0, 0),
        "!!!": (0, 0),
    }
    messages = [
        make_message(i, text, text, "2024-01-01")
        for i, text in enumerate(word_and_hit_counts)
    ]
    messages += [
        *[make_message(20, "twice", "dash darned cats", "2024-01-01")] * 2,
        make_message(21, None, "darn", "2024-01-01"),
        make_message(22, "undated", "darn", None),
        make_message(23, "silent", None, "2024-01-01"),
        make_message(24, "silent", "", "2024-01-01"),
    ]
    job, _ = run_stream(spark, tmp_path, messages, broadcast_limit)
    day = date(2024, 1, 1)
    expected = [
        (text, day, 1, n, hits, hits / n if n else None)
        for text, (n, hits) in word_and_hit_counts.items()
    ]
    assert_same_rows(job.result(), [*expected, ("twice", day, 2, 4, 2, 0.5)])

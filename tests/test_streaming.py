"""Each incremental job ends up with the batch result, across late rows, stops and restarts."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatshelf.cli import STREAMS
from chatshelf.models.user_rating import UserRatingModel
from chatshelf.operators.profanity import with_hit_counts
from chatshelf.operators.words import normalize_texts
from chatshelf.plans.chat import Chat
from chatshelf.plans.definitions import sql_definition
from chatshelf.plans.ratings import clean_ratings
from chatshelf.settings import ChatSettings
from chatshelf.sources.stored_table import StoredTable
from chatshelf.sources.tables import read_table
from chatshelf.streaming.gifs import GifLeaderboards, LinkTargets
from chatshelf.streaming.job import read_table_stream
from chatshelf.streaming.messages import CleanMessageArchive, MessageArchive
from chatshelf.streaming.ratings import BookMeans, RatingPredictions
from chatshelf.streaming.samples import SampleMoments
from chatshelf.streaming.sessions import HourlyActivity, SessionStore
from chatshelf.streaming.tone import ProfanityRates, SentimentShares
from tests.awkward_data import TABLES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    run_cases_concurrently,
    write_table,
)


def write_batch_files(folder, table, batches):
    for number, rows in enumerate(batches):
        write_table(folder, table, rows, f"part-{number}")
        os.utime(folder / f"part-{number}.parquet", (number, number))


def inject_failure_after_commit(table, fatal_batch):
    commit = table.commit

    def commit_and_die(batch, rows):
        commit(batch, rows)
        if batch == fatal_batch:
            raise OSError("power cut")

    table.commit = commit_and_die


@pytest.fixture(scope="module")
def after_a_crash(spark, awkward_dir, tmp_path_factory):
    """Each job after three batches of awkward rows, with a restart after its first write for the second."""
    root = tmp_path_factory.mktemp("streams")
    UserRatingModel.fit(clean_ratings(spark, awkward_dir)).save(f"{root}/model")
    arguments = dict.fromkeys(
        [GifLeaderboards, ProfanityRates, SentimentShares], [awkward_dir]
    )
    arguments[RatingPredictions] = [f"{root}/model"]

    def run(job_type):
        folder = root / job_type.__name__
        write_batch_files(
            folder / "arrivals",
            job_type.source,
            [TABLES[job_type.source][start::3] for start in range(3)],
        )
        stream = read_table_stream(
            spark, f"{folder}/arrivals", job_type.source, files_per_batch=1
        )
        doomed, restarted = (
            job_type(spark, f"{folder}/job", *arguments.get(job_type, []))
            for _ in range(2)
        )
        for table in vars(doomed).values():
            if isinstance(table, StoredTable):
                inject_failure_after_commit(table, "stream batch 1")
        with pytest.raises(StreamingQueryException, match="power cut"):
            doomed.start(stream).awaitTermination()
        restarted.start(stream).awaitTermination()
        return restarted

    jobs = run_cases_concurrently(run, STREAMS.values())
    return lambda job_type: jobs[job_type].result()


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (HourlyActivity, "hourly_activity"),
        (LinkTargets, "link_targets"),
        (BookMeans, "book_rating_stats"),
        (SampleMoments, "sample_skewness_kurtosis"),
    ],
)
def test_stream_equals_the_batch_definition(
    after_a_crash, awkward_dir, job_type, definition
):
    assert_matches_sql(
        after_a_crash(job_type).result(), awkward_dir, sql_definition(definition)
    )


def test_sessions_and_the_rows_set_aside(after_a_crash, awkward_dir):
    store = after_a_crash(SessionStore)
    merged = sql_definition("merge_sessions")
    assert_matches_sql(store.all_sessions(), awkward_dir, merged)
    assert_matches_sql(
        store.result(),
        awkward_dir,
        f"{merged} WHERE author IS NOT NULL AND created_at IS NOT NULL",
    )


def test_cleaned_messages_are_stored_once(after_a_crash, awkward_dir):
    distinct = f"SELECT DISTINCT * FROM ({sql_definition('clean_messages')})"
    assert_matches_sql(
        after_a_crash(CleanMessageArchive).result(), awkward_dir, distinct
    )


def test_gif_leaderboards(after_a_crash, awkward_dir):
    job = after_a_crash(GifLeaderboards)
    assert_matches_sql(job.result(), awkward_dir, sql_definition("author_top_gifs"))


def get_normalized_messages(chat):
    dated = chat.cleaned.selectExpr(
        "author", "date(created_at) AS day", "content"
    ).dropna(subset="day")
    return normalize_texts(dated, chat.stop_words, chat.lemmas)


def test_profanity_rates(spark, after_a_crash, awkward_dir):
    chat = Chat(spark, awkward_dir)
    days = (
        with_hit_counts(get_normalized_messages(chat), chat.lexicon)
        .dropna(subset="author")
        .groupBy("author", "day")
    )
    expected = days.agg(
        F.count("*"),
        F.sum("words"),
        F.sum("hits"),
        F.expr("try_divide(sum(hits), sum(words))"),
    )
    assert_same_rows(after_a_crash(ProfanityRates).result(), expected)


def test_sentiment_shares(spark, after_a_crash, awkward_dir):
    chat, windows = Chat(spark, awkward_dir), {}
    for day, sentiment in collect_rows(
        chat.classify(get_normalized_messages(chat)).select("day", "sentiment")
    ):
        for age in range(7):
            windows.setdefault(day - timedelta(age), Counter())[sentiment] += 1
    expected = [
        (day, n.total(), *(n[mood] / n.total() for mood in (1, 0, 2)))
        for day, n in windows.items()
    ]
    assert_same_rows(after_a_crash(SentimentShares).result(), expected)


def test_rating_predictions(spark, after_a_crash, awkward_dir):
    job = after_a_crash(RatingPredictions)
    pairs = read_table(spark, awkward_dir, "ratings").dropna(
        subset=["user_id", "book_id"]
    )
    assert_same_rows(
        job.result(), job.model.predict(pairs).select(*pairs.columns, "prediction")
    )


def test_overlapping_exports_merge_by_id(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path))
    rows = TABLES["messages"]
    exports = {
        "early": rows[:300],
        "late": rows[200:],
        "empty": [],
        "early again": rows[:300],
    }
    for name in ("late", "empty", "early", "late", "early again"):
        archive.apply(name, make_df(spark, exports[name], "messages"))
    assert_same_rows(archive.result(), set(rows))


def test_late_messages_bridge_and_enter_sessions(spark, tmp_path):
    # Made-up chat turns, in order of arrival.
    batches = [
        [
            make_message(1, "ann", "a a a a", "2024-01-01 09:50"),
            make_message(2, "ann", "d", "2024-01-01 10:30"),
        ],
        [make_message(3, "ann", "c", "2024-01-01 10:10")],
        [make_message(4, "ann", "b", "2024-01-01 10:00")],
    ]
    store = SessionStore(spark, f"{tmp_path}/sessions")
    activity = HourlyActivity(spark, f"{tmp_path}/hours")
    for number in (0, 1, 2, 1):
        for job in (store, activity):
            job.apply(str(number), make_df(spark, batches[number], "messages"))
    start = datetime(2024, 1, 1, 12, 50)
    end = datetime(2024, 1, 1, 13, 30)
    assert collect_rows(store.result()) == [("ann", "a a a a b c d", start, end, 4)]
    assert collect_rows(activity.result()) == [("ann", 13, 1)]


def test_one_more_message_in_a_long_session_writes_three_rows(spark, tmp_path):
    rows = [
        make_message(
            n, "ann", f"m{n}", str(datetime(2024, 1, 1) + timedelta(minutes=n))
        )
        for n in range(5001)
    ]
    store = SessionStore(spark, str(tmp_path))
    store.apply("history", make_df(spark, rows[1:], "messages"))
    store.apply("late", make_df(spark, rows[:1], "messages"))
    assert collect_rows(
        store.messages.changes().filter("_version = 2").select("content")
    ) == [("m0",)]
    assert_same_rows(
        store.sessions.changes().filter("_version = 2").select("n_messages"),
        [(None,), (5001,)],
    )
    assert collect_rows(store.result().select("content")) == [
        (" ".join(row[4] for row in rows),)
    ]


def test_image_that_returns_to_the_top_keeps_its_count(spark, awkward_dir, tmp_path):
    links = [[0, 0], [1, 1, 1], [0, 0]]
    batches = [
        [make_message(1, "ann", f"https://gifs.example/{link}", None) for link in batch]
        for batch in links
    ]
    write_batch_files(tmp_path / "arrivals", "messages", batches)
    job = GifLeaderboards(spark, str(tmp_path / "job"), awkward_dir, size=1)
    job.start(
        read_table_stream(spark, str(tmp_path / "arrivals"), "messages", 1)
    ).awaitTermination()
    assert collect_rows(job.result()) == [("ann", 1, 'a?x=<1>&y="', 4)]


def test_wrapped_days_cannot_be_kept_incrementally(spark, tmp_path):
    with pytest.raises(ValueError, match="wrap_days"):
        SessionStore(spark, str(tmp_path), ChatSettings(wrap_days=True))

"""Tests for sentiment and entity annotation on synthetic text, using lookup tables and custom models."""

import math
import os
import random
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from chatshelf.functions import scores
from chatshelf.operators.entities import with_entities
from chatshelf.operators.inference import apply_model
from chatshelf.operators.profanity import with_hit_counts
from chatshelf.operators.sentiment import (
    aggregate_author_sentiment,
    class_labels,
    classify,
)
from chatshelf.plans import steps
from chatshelf.plans.chat import Chat
from tests.helpers import (
    assert_same_rows,
    evaluate_column_function,
    make_df,
    make_message,
    collect_rows,
    write_table,
)


def find_leftmost_longest_matches(words, phrases):
    matches, start = [], 0
    while start < len(words):
        lengths = [
            n
            for n in range(1, 6)
            if start + n <= len(words) and " ".join(words[start : start + n]) in phrases
        ]
        if lengths:
            matches.append(" ".join(words[start : start + max(lengths)]))
        start += max(lengths, default=1)
    return matches


@pytest.mark.parametrize("seed", [1, 2])
def test_phrase_matching_is_leftmost_longest(spark, seed):
    rng = random.Random(seed)
    phrases = [
        " ".join(rng.choices("abcd", k=rng.choice([1, 2, 2, 3, 3, 5])))
        for _ in range(12)
    ]
    phrases += ["", "a  b", "e ", "e e"]
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(25))) for _ in range(150)]
    texts += [texts[0], "", "ab", " ".join("e" * 301)]
    tagged_df = with_entities(
        make_df(spark, zip(texts), "content string"),
        make_df(spark, zip(phrases), "phrase string"),
    )
    assert_same_rows(
        tagged_df,
        [
            (text, find_leftmost_longest_matches(text.split(), phrases))
            for text in texts
        ],
    )


def test_long_text_is_annotated_without_truncation(spark):
    # Copying this text once per word would take hours.
    content = "new york is big " * 100_000
    lexicon_df = make_df(spark, [("big",)], "word string")
    phrases_df = make_df(spark, [("new york",)], "phrase string")
    [row] = with_entities(
        with_hit_counts(make_df(spark, [(content,)], "content string"), lexicon_df),
        phrases_df,
    ).collect()
    assert (row.content, row.words, row.hits, row.entities) == (
        content,
        400_000,
        100_000,
        ["new york"] * 100_000,
    )


def test_custom_extractor_replaces_phrase_table(spark):
    def load_model():
        return lambda batch: [
            [word for word in text.split() if word.istitle()] for text in batch
        ]

    tagged_df = with_entities(
        make_df(spark, [("Ann met Bob and Ann",), ("nobody",)], "content string"),
        load_model,
    )
    assert_same_rows(tagged_df.select("entities"), [(["Ann", "Bob", "Ann"],), ([],)])


def test_custom_classifier_replaces_weights_table(spark):
    def load_model():
        return lambda batch: [
            [0.0, 1000.0 * text.count("+"), 1000.0 * text.count("-")] for text in batch
        ]

    texts_df = make_df(
        spark,
        [("ann", ""), ("ann", "++-"), ("ann", "+-")],
        "author string, content string",
    )
    classified_df = classify(texts_df, load_model)
    expected = [
        ("", 0, "нейтрально", 1 / 3),
        ("++-", 1, "позитив", 1.0),
        ("+-", 1, "позитив", 0.5),
    ]
    assert_same_rows(classified_df.drop("author"), expected)
    assert_same_rows(
        aggregate_author_sentiment(classified_df), [("ann", 2, 1, 0, 2 / 3, 1 / 3, 0.0)]
    )


def test_model_input_is_deduplicated_and_batched(spark):
    def load_model():
        return lambda batch: [len(batch)] * len(batch)

    batch_sizes = evaluate_column_function(
        spark,
        lambda text: apply_model(text, load_model, "int", batch_size=2),
        ["ccc", "a", None, "a", "bb"],
    )
    assert batch_sizes == [1, 2, None, 2, 2]


def test_missing_prediction_fails_job(spark):
    with pytest.raises(Exception, match="shorter"):
        classify(
            make_df(spark, [("a",)], "content string"), lambda: lambda batch: []
        ).collect()


def test_softmax_is_numerically_stable(spark):
    moderate, extreme = evaluate_column_function(
        spark, scores.softmax, [[0.0, math.log(3)], [1e300, -1e300]], "array<double>"
    )
    assert moderate == pytest.approx([0.25, 0.75])
    assert extreme == [1.0, 0.0]


def test_unknown_class_maps_to_null_label(spark):
    labels = evaluate_column_function(
        spark,
        lambda class_id: scores.map_labels(class_id, class_labels()),
        [2, 3, None],
        "int",
    )
    assert labels == ["негатив", None, None]


def test_class_order_and_input_column_are_configurable(spark):
    def load_model():
        return lambda batch: [[float(text == "bad"), 0.5, 0.0] for text in batch]

    texts_df = make_df(
        spark, [("ann", "fine", "bad")], "author string, content string, written string"
    )
    classified_df = classify(
        texts_df, load_model, "written", ("negative", "neutral", "positive")
    )
    assert collect_rows(
        aggregate_author_sentiment(classified_df).select("negative", "neutral")
    ) == [(1, 0)]
    with pytest.raises(ValueError, match="class order"):
        classify(texts_df, load_model, class_order=("negative", "positive"))


def test_long_texts_use_smaller_batches(spark):
    def load_model():
        return lambda batch: [len(batch)] * len(batch)

    texts = ["a", "b", "c", "d" * 5, "e" * 5, "f" * 99]
    assert evaluate_column_function(
        spark, lambda text: apply_model(text, load_model, "int", 256, 10), texts
    ) == [3, 3, 3, 2, 2, 1]


def test_model_is_loaded_once_per_worker(spark):
    def load_model():
        load_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda batch: [load_id] * len(batch)

    texts_df = spark.range(64, numPartitions=64).selectExpr("string(id) AS text")
    load_ids = {
        load_id
        for (load_id,) in collect_rows(
            texts_df.select(apply_model(texts_df["text"], load_model, "string"))
        )
    }
    assert len(load_ids) == len({load_id.split()[0] for load_id in load_ids}) < 64


def test_overlapping_matches_resolve_in_linear_time(spark):
    texts_df = make_df(spark, [("la " * 400_001,)], "content string")
    phrases_df = make_df(spark, [("la la",)], "phrase string")
    assert collect_rows(
        with_entities(texts_df, phrases_df).selectExpr("size(entities)")
    ) == [(200_000,)]


def write_one_session_per_author(data_dir, texts_by_author, **tables):
    """Write each author's messages seven minutes apart, so a session spans many chunks of a few messages each."""
    rows = [
        make_message(
            1000 * author_index + message_index,
            author,
            text,
            str(datetime(2024, 1, 1) + timedelta(minutes=7 * message_index)),
        )
        for author_index, (author, texts) in enumerate(texts_by_author.items())
        for message_index, text in enumerate(texts)
    ]
    tables |= {
        "messages": rows,
        "stop_words": [("и", "russian")],
        "word_forms": [("ab", 1, "a b")],
    }
    for name, table in tables.items():
        write_table(data_dir, name, table)
    return str(data_dir)


def test_entities_match_across_message_and_chunk_boundaries(spark, tmp_path):
    rng = random.Random(5)
    phrases = ["a", "a b", "a b c a b", "b c", "c c", "b a c"]
    words_by_author = {"ann": ["a", "b", "c", "ab", "и", "и", "x"], "bob": ["c", "и"]}
    texts_by_author = {
        author: [" ".join(rng.choices(words, k=rng.randint(1, 2))) for _ in range(900)]
        for author, words in words_by_author.items()
    }
    data_dir = write_one_session_per_author(
        tmp_path,
        texts_by_author,
        entity_phrases=[(phrase, "place") for phrase in phrases],
    )
    lemmas_by_author = {
        author: " ".join(texts).replace("ab", "a b").replace("и", "").split()
        for author, texts in texts_by_author.items()
    }
    expected = Counter(
        (author, entity)
        for author, lemmas in lemmas_by_author.items()
        for entity in find_leftmost_longest_matches(lemmas, phrases)
    )
    assert_same_rows(
        steps.author_entity_counts(spark, data_dir),
        [(*key, n) for key, n in expected.items()],
    )


def test_model_input_is_truncated_mid_message(spark, tmp_path):
    prefix_texts = ["x и ab x x"] * 102
    texts_by_author = {
        "ann": [*prefix_texts, "x good bad bad", "bad"],
        "bob": [*prefix_texts, "x x good", "good"],
    }
    weights = [("good", 0, 1000, 0), ("bad", 0, 0, 1000)]
    sentiment_df = Chat(
        spark,
        write_one_session_per_author(
            tmp_path, texts_by_author, sentiment_weights=weights
        ),
    ).session_moods()
    expected = [("ann", "позитив", math.e / (math.e + 2)), ("bob", "нейтрально", 1 / 3)]
    assert_same_rows(
        sentiment_df.select("author", "sentiment_label", "confidence"), expected
    )

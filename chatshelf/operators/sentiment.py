"""Three-class sentiment classification and aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.functions.scores import argmax, map_labels, top_probability
from chatshelf.functions.text import tokenize
from chatshelf.operators.inference import ModelLoader, apply_model
from chatshelf.operators.sessions import (
    SEGMENT_KEY,
    SESSION_KEY,
    cumulative_segment_window,
)
from chatshelf.operators.words import WordRows

# Sentiment classes in report order, mapped to the labels shown to chat members.
SENTIMENT_LABELS = {
    "positive": "позитив",
    "neutral": "нейтрально",
    "negative": "негатив",
}
# Default order of the sentiment classes in a model's score array.
CLASS_ORDER = ("neutral", "positive", "negative")

# Context window of BERT-style classifiers. The word-weight model is defined to use the same limit.
MAX_SEQUENCE_LENGTH = 512

SentimentModel = DataFrame | ModelLoader


def class_labels(class_order: Sequence[str] = CLASS_ORDER) -> dict[int, str]:
    """Map each class index to its display label."""
    if sorted(class_order) != sorted(SENTIMENT_LABELS):
        raise ValueError(
            f"The class order must name each of {', '.join(SENTIMENT_LABELS)} once"
        )
    return {
        index: SENTIMENT_LABELS[sentiment]
        for index, sentiment in enumerate(class_order)
    }


def word_weight_features(model: DataFrame) -> DataFrame:
    """Convert a word-weight table to ``w_<sentiment>`` features keyed by ``word``."""
    return model.selectExpr(
        "token AS word", *(f"w_{sentiment}" for sentiment in SENTIMENT_LABELS)
    )


def with_scores(
    texts: DataFrame,
    model: SentimentModel,
    text_col: str = "content",
    class_order: Sequence[str] = CLASS_ORDER,
) -> DataFrame:
    """Add ``scores``, the three class scores for ``text_col``.

    ``model`` is either a table of word weights in thousandths, ``(token, w_neutral, w_positive,
    w_negative)``, or a function that loads any three-class model (see ``inference.apply_model``).
    """
    if not isinstance(model, DataFrame):
        return texts.withColumn(
            "scores", apply_model(F.col(text_col), model, "array<double>")
        )
    word_rows = WordRows(
        texts,
        F.slice(tokenize(F.col(text_col)), 1, MAX_SEQUENCE_LENGTH),
        word_weight_features(model),
    )
    return word_rows.regroup(word_rows.words, _sum_class_weights(class_order))


def score_sessions(
    piece_words: DataFrame, class_order: Sequence[str] = CLASS_ORDER, **counts: Column
) -> DataFrame:
    """Return ``SESSION_KEY``, ``created_at``, ``scores`` and any named ``counts`` per session.

    ``piece_words`` holds the words of session segments with their :func:`word_weight_features`. The full session
    text is never assembled: each segment is reduced to its length and the weights of its leading words, and the
    lengths of the preceding segments determine how many of those words fit within ``MAX_SEQUENCE_LENGTH``.
    """
    weight_cols = [f"w_{sentiment}" for sentiment in SENTIMENT_LABELS]
    numbered_words = piece_words.withColumn(
        "place", F.count("word").over(cumulative_segment_window())
    )
    is_scorable = (F.col("place") <= MAX_SEQUENCE_LENGTH) & F.coalesce(
        *weight_cols
    ).isNotNull()
    segments = numbered_words.groupBy(*SEGMENT_KEY, "created_at").agg(
        F.count("word").alias("length"),
        F.collect_list(F.when(is_scorable, F.struct("place", *weight_cols))).alias(
            "weighted"
        ),
        *(agg_expr.alias(name) for name, agg_expr in counts.items()),
    )
    word_offset = F.sum("length").over(
        Window.partitionBy(SESSION_KEY).orderBy("_slot")
    ) - F.col("length")
    weight_sums = {
        name: F.expr(
            f"aggregate(weighted, 0L, (total, word) -> total + if(word.place <= room, word.{name}, 0))"
        )
        for name in weight_cols
    }
    by_session = (
        segments.withColumn("room", MAX_SEQUENCE_LENGTH - word_offset)
        .withColumns(weight_sums)
        .groupBy(*SESSION_KEY, "created_at")
    )
    return by_session.agg(
        _sum_class_weights(class_order), *(F.sum(name).alias(name) for name in counts)
    )


def _sum_class_weights(class_order: Sequence[str]) -> Column:
    return F.array(
        *(
            F.expr(f"coalesce(sum(w_{sentiment}), 0) / 1000")
            for sentiment in class_order
        )
    ).alias("scores")


def with_labels(
    scored: DataFrame, class_order: Sequence[str] = CLASS_ORDER
) -> DataFrame:
    """Replace ``scores`` with the predicted ``sentiment`` class, ``sentiment_label`` and ``confidence``."""
    scores = F.col("scores")
    label = map_labels(F.col("sentiment"), class_labels(class_order))
    classified = scored.withColumn("sentiment", argmax(scores))
    return classified.withColumns(
        {"sentiment_label": label, "confidence": top_probability(scores)}
    ).drop("scores")


def classify(
    texts: DataFrame,
    model: SentimentModel,
    text_col: str = "content",
    class_order: Sequence[str] = CLASS_ORDER,
) -> DataFrame:
    """Classify ``text_col``, adding the predicted ``sentiment`` class, ``sentiment_label`` and ``confidence``."""
    return with_labels(with_scores(texts, model, text_col, class_order), class_order)


def sentiment_count_columns() -> list[Column]:
    """Return aggregates that count the ``positive``, ``neutral`` and ``negative`` texts in a group."""
    return [
        F.count_if(F.col("sentiment_label") == label).alias(sentiment)
        for sentiment, label in SENTIMENT_LABELS.items()
    ]


def with_sentiment_shares(counts: DataFrame) -> DataFrame:
    """Add ``positive_share``, ``neutral_share`` and ``negative_share`` from :func:`sentiment_count_columns`."""
    return counts.selectExpr(
        "*",
        *(
            f"try_divide({sentiment}, {' + '.join(SENTIMENT_LABELS)}) AS {sentiment}_share"
            for sentiment in SENTIMENT_LABELS
        ),
    )


def aggregate_author_sentiment(classified: DataFrame) -> DataFrame:
    """Compute the count and share of each author's texts in each sentiment class."""
    return with_sentiment_shares(
        classified.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(*sentiment_count_columns())
    )

"""Profanity, sentiment and named entity jobs over the prepared sessions.

In addition to the sessions' source tables, they read ``profanity_lines``, ``sentiment_weights`` and
``entity_phrases``. The ``model`` and ``tagger`` arguments override the last two (see ``models.language``).
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatshelf.models import language
from chatshelf.operators import activity, entities, gifs, profanity, sentiment
from chatshelf.operators.entities import Tagger
from chatshelf.operators.sentiment import SentimentModel
from chatshelf.operators.sessions import (
    SESSION_KEY,
    TIME_RANGE_KEY,
    compute_session_stats,
)
from chatshelf.plans.chat import Chat, StagedChat
from chatshelf.plans.gifs import with_default_authors
from chatshelf.runtime.scratch import materialize, output_path, ship_folder
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.author_reports import read_author_reports, update_author_reports

REQUESTED_LIST_SIZE = 150
# Class order for a model that breaks ties between positive and negative in favour of negative.
NEGATIVE_BEFORE_POSITIVE = replace(
    DEFAULTS, class_order=("neutral", "negative", "positive")
)


def profanity_report(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Rank authors by profanity count and by profanity rate (profane words as a share of all their words)."""
    return profanity.rank_authors(
        profanity.count_hits_by_author(Chat(spark, data_dir, settings).marked_words())
    )


def flag_profane_sessions(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """List the sessions that contain profanity, with the matched words, for moderator review."""
    return profanity.count_hits_by_session(
        Chat(spark, data_dir, settings).marked_words()
    ).filter("hits > 0")


def classify_sentiment(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Label every prepared session neutral, positive or negative, with the model's confidence."""
    chat = Chat(spark, data_dir, settings)
    classified = chat.classify(chat.prepared, model)
    return classified.select(
        "author", "created_at", "content", "sentiment", "sentiment_label", "confidence"
    )


def classify_sentiment_pretrained(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ChatSettings = DEFAULTS,
) -> DataFrame:
    """Label every prepared session with the ONNX sequence classifier in ``model_dir``."""
    return classify_sentiment(
        spark,
        data_dir,
        settings,
        language.onnx_classifier(ship_folder(spark, model_dir)),
    )


def sentiment_report(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Report each author's counts and shares of positive, neutral and negative sessions."""
    return sentiment.aggregate_author_sentiment(
        Chat(spark, data_dir, settings).session_moods(model)
    )


def extract_entities(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Extract named entities from every prepared session, preserving order and duplicates."""
    chat = Chat(spark, data_dir, settings)
    return chat.tag(chat.prepared, tagger).select(
        "author", "created_at", "content", "entities"
    )


def extract_entities_pretrained(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ChatSettings = DEFAULTS,
) -> DataFrame:
    """Extract named entities from every prepared session with the ONNX token classifier in ``model_dir``."""
    return extract_entities(
        spark, data_dir, settings, language.onnx_tagger(ship_folder(spark, model_dir))
    )


def entity_ranking(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Rank all named entities in the chat by mention count."""
    return entities.rank_entities(
        Chat(spark, data_dir, settings).session_entities(tagger)
    )


def author_entity_clouds(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    tagger: Tagger | None = None,
    size: int = entities.WORD_CLOUD_SIZE,
) -> DataFrame:
    """List each author's ``size`` most mentioned entities (20 by default), with their word cloud weights."""
    return entities.author_clouds(
        Chat(spark, data_dir, settings).session_entities(tagger), size
    )


def entity_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Find entities that co-occur within sessions, as an indicator of the chat's topics."""
    return entities.compute_entity_overlaps(
        Chat(spark, data_dir, settings).session_entities(tagger, one_row_each=True)
    )


def entity_sentiment(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Aggregate sentiment per entity over the sessions that mention it."""
    chat = Chat(spark, data_dir, settings)
    model = chat.model_or_default(model)
    tagger = chat.tagger_or_default(tagger)
    if not (isinstance(model, DataFrame) and isinstance(tagger, DataFrame)):
        return entities.aggregate_entity_sentiment(
            chat.classify(
                chat.tag(chat.prepared, tagger).filter("size(entities) > 0"), model
            )
        )
    words = chat.prepared_words(
        sentiment.word_weight_features(model), entities.entity_word_features(tagger)
    )
    classified = sentiment.with_labels(
        sentiment.score_sessions(words, settings.class_order), settings.class_order
    )
    entity_sets = entities.session_entity_sets(entities.session_entities(words, tagger))
    # A struct join key is null-safe, so sessions with a null author still match.
    join_key = F.struct(*SESSION_KEY).alias("session")
    return entities.aggregate_entity_sentiment(
        entity_sets.select(join_key, "entities").join(
            classified.select(join_key, "sentiment_label"), "session"
        )
    )


def monthly_tone_trend(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Compute each author's monthly profanity rate and sentiment shares."""
    sessions = Chat(spark, data_dir, settings).session_moods(model, count_hits=True)
    annotated = sessions.dropna(subset=["author", "created_at"])
    monthly_stats = annotated.groupBy(
        "author", F.expr("trunc(date(created_at), 'month') AS month_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.expr("try_divide(sum(hits), sum(words)) AS profanity_rate"),
        *sentiment.sentiment_count_columns(),
    )
    author_window = Window.partitionBy("author").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(author_window), 1
    ) == F.col("month_start")
    previous_share = F.when(
        is_consecutive_month, F.lag("negative_share").over(author_window)
    ).alias("previous_negative_share")
    return sentiment.with_sentiment_shares(monthly_stats).select(
        "author",
        "month_start",
        "sessions",
        "profanity_rate",
        "positive_share",
        "negative_share",
        previous_share,
    )


def author_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Build one profile row per author: activity, profanity, sentiment, top GIF and top entity."""
    chat = StagedChat(spark, data_dir, settings)
    classified, tagged = chat.moods_and_entities(model, tagger)
    by_hour = classified.groupBy("author", F.hour("created_at").alias("hour"))
    aggregates = [
        F.count("*").alias("n"),
        F.sum("hits").alias("hits"),
        F.sum("words").alias("words"),
    ]
    hourly_stats = by_hour.agg(*aggregates, *sentiment.sentiment_count_columns())
    metric_dfs = [
        chat.messages.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(F.count("*").alias("n_messages")),
        hourly_stats.groupBy("author").agg(
            F.expr("sum(n) AS sessions"),
            F.expr(
                "min_by(hour, struct(-n, hour)) FILTER (WHERE hour IS NOT NULL) AS peak_hour"
            ),
            F.expr("try_divide(sum(hits), sum(words)) AS profanity_rate"),
            F.expr("sum(positive) / sum(n) AS positive_share"),
            F.expr("sum(negative) / sum(n) AS negative_share"),
        ),
        gifs.top_gifs(gifs.count_gif_uses(chat.resolved_links), size=1).selectExpr(
            "author", "gif_url AS top_gif"
        ),
        entities.author_clouds(tagged, size=1).selectExpr(
            "author", "entity AS top_entity"
        ),
    ]
    return reduce(lambda acc, df: acc.join(df, "author", "left"), metric_dfs).fillna(
        0, ["sessions"]
    )


def requested_author_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
    size: int = REQUESTED_LIST_SIZE,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Upsert a report of active hours, GIFs and entities for each author in ``settings.authors``.

    Only those authors' messages are read. Existing reports for other authors are left unchanged.
    """
    settings = with_default_authors(settings)
    chat = Chat(spark, data_dir, settings)
    filtered_sessions = compute_session_stats(chat.stored, settings.rule).filter(
        F.col("n_words") >= settings.min_words
    )
    hour_rank = F.row_number().over(Window.partitionBy("author").orderBy("hour_of_day"))
    sections = {
        "hour": (
            activity.hourly_activity(filtered_sessions).withColumn("place", hour_rank),
            "string(hour_of_day)",
            "sessions",
        ),
        "gif": (
            gifs.top_gifs(gifs.count_gif_uses(chat.resolved_links), size),
            "gif_url",
            "uses",
        ),
        "entity": (
            entities.author_clouds(chat.session_entities(tagger), size),
            "entity",
            "mentions",
        ),
    }
    section_dfs = [
        ranked.selectExpr(
            "author",
            f"'{section}' AS section",
            "place",
            f"{item_expr} AS item",
            f"{count_column} AS n",
        )
        for section, (ranked, item_expr, count_column) in sections.items()
    ]
    path = output_path(spark, output_dir, "author_reports")
    update_author_reports(
        materialize(reduce(DataFrame.union, section_dfs)), path, settings.authors
    )
    return read_author_reports(spark, path).filter(
        F.col("author").isin(list(settings.authors))
    )


def compare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = NEGATIVE_BEFORE_POSITIVE,
    model: SentimentModel | None = None,
    tagger: Tagger | None = None,
    model_inputs: tuple[str, str] = ("plain", "prepared"),
    tagger_inputs: tuple[str, str] = ("plain", "prepared"),
) -> DataFrame:
    """Measure the effect of lemmatization and stop word removal by running both models on two variants of each session.

    The available text variants are ``written``, ``plain`` (``written`` lowercased) and ``prepared``.
    """
    chat = Chat(spark, data_dir, settings)
    texts = chat.glossary().with_normalized(
        chat.kept.select(*TIME_RANGE_KEY, "content"), "prepared"
    )
    texts = texts.selectExpr(
        *TIME_RANGE_KEY, "content AS written", "lower(content) AS plain", "prepared"
    )
    annotated = texts.select(
        *TIME_RANGE_KEY, *dict.fromkeys([*model_inputs, *tagger_inputs])
    )
    for variant in model_inputs:
        labelled = chat.classify(annotated, model, variant).withColumnRenamed(
            "sentiment_label", f"{variant}_label"
        )
        annotated = labelled.drop("sentiment", "confidence")
    for variant in tagger_inputs:
        annotated = chat.tag(annotated, tagger, variant).withColumnRenamed(
            "entities", f"{variant}_entities"
        )
    return annotated.groupBy([f"{variant}_label" for variant in model_inputs]).agg(
        F.count("*").alias("sessions"),
        *(
            F.expr(f"sum(size({variant}_entities)) AS {variant}_mentions")
            for variant in tagger_inputs
        ),
        F.expr(
            "count_if({}_entities = {}_entities) AS same_entities".format(
                *tagger_inputs
            )
        ),
    )

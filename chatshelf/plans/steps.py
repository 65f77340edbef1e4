"""Individual pipeline steps exposed as standalone jobs, for inspecting intermediate results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions import links, scores, text, times
from chatshelf.operators import entities, gifs, profanity, sentiment, words
from chatshelf.operators.ranking import number_rows
from chatshelf.operators.sessions import TIME_RANGE_KEY
from chatshelf.plans.annotations import author_entity_clouds, sentiment_report
from chatshelf.plans.chat import Chat
from chatshelf.plans.gifs import DEFAULT_AUTHORS
from chatshelf.plans.numeric import sample_skewness_kurtosis
from chatshelf.plans.sessions import parse_message_times
from chatshelf.plans.words import PREPARED_SCHEMA, publish_prepared_sessions
from chatshelf.runtime.partitioning import ensure_min_parallelism
from chatshelf.runtime.scratch import output_path
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.csv_files import read_csv
from chatshelf.sources.versions import VersionedFolder

# Chat export columns that no report uses.
METADATA_COLUMNS = ("id", "channel", "author_id", "pinned", "mentions", "attachments")


def messages_with_gif_host(
    spark: SparkSession, data_dir: str, host: str = links.GIF_HOST
) -> DataFrame:
    """Return the raw messages that mention the GIF host."""
    return Chat(spark, data_dir).messages.filter(
        links.mentions_host(F.col("content"), host)
    )


def messages_by_authors(
    spark: SparkSession, data_dir: str, authors: Sequence[str] = DEFAULT_AUTHORS
) -> DataFrame:
    """Return the raw messages from the given authors."""
    return Chat(spark, data_dir).messages.filter(F.col("author").isin(list(authors)))


def messages_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the metadata columns from the raw messages, leaving author, content and timestamp."""
    return Chat(spark, data_dir).messages.drop(*METADATA_COLUMNS)


def message_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("created_at", "channel", "author"),
) -> DataFrame:
    """Select the given columns of the raw messages, in order. Defaults to timestamp, channel and author."""
    return Chat(spark, data_dir).messages.select(*columns)


def messages_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages with non-null content."""
    return Chat(spark, data_dir).messages.dropna(subset="content")


def non_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages with non-empty content, including whitespace-only messages."""
    return Chat(spark, data_dir).messages.filter("content != ''")


def _transform_message_content(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[Column], Column],
    name: str = "content",
) -> DataFrame:
    return Chat(spark, data_dir).messages.select(
        "id", step(F.col("content")).alias(name)
    )


def texts_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip ``<...>`` tags from each message."""
    return _transform_message_content(spark, data_dir, text.strip_tags)


def texts_without_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from each message."""
    return _transform_message_content(spark, data_dir, text.strip_urls)


def texts_in_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all characters except the chat's alphabet and whitespace from each message."""
    return _transform_message_content(spark, data_dir, text.keep_alphabet)


def texts_in_lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message to lowercase."""
    return _transform_message_content(spark, data_dir, F.lower)


def texts_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except Unicode word characters and whitespace from each message."""
    return _transform_message_content(spark, data_dir, text.strip_punctuation)


def texts_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each message and remove punctuation and stop words. Null content stays null."""
    chat = Chat(spark, data_dir)
    texts = ensure_min_parallelism(chat.messages).selectExpr(
        "id", "content IS NULL AS is_missing", "content"
    )
    return words.normalize_texts(texts, chat.stop_words).selectExpr(
        "id", "if(is_missing, NULL, content) AS content"
    )


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per word, with the word's position."""
    tokenized = _transform_message_content(spark, data_dir, text.tokenize, "words")
    return tokenized.selectExpr("id", "posexplode(words) AS (position, word)")


def message_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each message."""
    return _transform_message_content(spark, data_dir, text.word_count, "n_words")


def message_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's UTC timestamp, before conversion to local time."""
    return Chat(spark, data_dir).messages.select(
        "id", times.parse_utc_time(F.col("created_at")).alias("utc_time")
    )


def message_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp in local time."""
    return parse_message_times(spark, data_dir).select("id", "created_at")


def message_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hour in which each message was sent."""
    return parse_message_times(spark, data_dir).select("id", "hour_of_day")


def posted_gif_links(
    spark: SparkSession, data_dir: str, host: str = links.GIF_HOST
) -> DataFrame:
    """Extract the first GIF link from each message, or null if it has none."""
    link = links.first_link(F.col("content"), host).alias("link")
    return Chat(spark, data_dir).messages.select("id", "author", link)


def page_image_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``img`` tag for each fetched URL's current image."""
    targets = Chat(spark, data_dir).link_targets
    return targets.select("url", links.image_markup(F.col("gif_url")).alias("markup"))


def author_gif_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GIF uses per author and image."""
    return gifs.count_gif_uses(Chat(spark, data_dir).resolved_links)


def author_top_gifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each author's 20 most used images, without writing reports."""
    return gifs.top_gifs(author_gif_uses(spark, data_dir))


def kept_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions with at least four words, before text normalization."""
    return Chat(spark, data_dir).kept.select("author", "content", "created_at")


def sessions_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session a global row number, ordered by timestamp descending."""
    sessions = Chat(spark, data_dir).session_sizes.select(
        "author", "created_at", "n_messages"
    )
    return number_rows(
        sessions, [F.desc_nulls_last("created_at"), F.asc_nulls_last("author")]
    )


def lemmatized_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the sessions that meet the minimum word count, before punctuation and stop words are removed."""
    chat = Chat(spark, data_dir)
    sessions = chat.kept.select(*TIME_RANGE_KEY, "created_at", "content")
    return words.lemmatize_texts(sessions, chat.table("word_forms")).select(
        "author", "content", "created_at"
    )


def prepared_session_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the prepared sessions and read them back from CSV. Empty content is read back as null."""
    path = output_path(spark, output_dir, "prepare_sessions")
    publish_prepared_sessions(Chat(spark, data_dir), path)
    return read_csv(
        spark, f"{VersionedFolder(spark, path).latest()}/csv", PREPARED_SCHEMA
    )


def stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each standard and custom stop word in the cleaned messages."""
    chat = Chat(spark, data_dir)
    counts = words.count_words(chat.cleaned, text.tokenize(F.lower("content")))
    return chat.stop_words.join(
        counts.select("word", "occurrences"), "word", "left"
    ).fillna(0)


def lexicon_entries(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return the distinct words in the profanity lexicon, trimmed and lowercased."""
    return Chat(spark, data_dir, settings).lexicon


def session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and profanity hits in each prepared session."""
    return profanity.count_hits_by_session(Chat(spark, data_dir).marked_words()).drop(
        "matched"
    )


def author_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's profanity hit count, word count and hit rate, without ranking the authors."""
    return profanity.count_hits_by_author(Chat(spark, data_dir).marked_words())


def author_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profanity hits per author."""
    return author_hit_rates(spark, data_dir).select("author", "hits")


def author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words across each author's prepared sessions."""
    by_author = (
        Chat(spark, data_dir).prepared_words().dropna(subset="author").groupBy("author")
    )
    return by_author.agg(F.count("word").alias("words"))


def sentiment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment class probabilities and the predicted class for each prepared session."""
    chat = Chat(spark, data_dir)
    scored = sentiment.score_sessions(
        chat.prepared_words(
            sentiment.word_weight_features(chat.table("sentiment_weights"))
        )
    )
    probabilities = [
        F.col("chances")[sentiment.CLASS_ORDER.index(label)].alias(f"p_{label}")
        for label in sentiment.SENTIMENT_LABELS
    ]
    predicted_class = scores.argmax(F.col("scores")).alias("sentiment")
    scored = scored.withColumn("chances", scores.softmax(F.col("scores")))
    return scored.select("author", "created_at", *probabilities, predicted_class)


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared session's sentiment class index and label."""
    return (
        Chat(spark, data_dir)
        .session_moods()
        .select("author", "created_at", "sentiment", "sentiment_label")
    )


def author_mood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per author, pivoted by sentiment label."""
    return sentiment_report(spark, data_dir).select(
        "author", *sentiment.SENTIMENT_LABELS
    )


def author_mood_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each author's sessions with each sentiment label."""
    return sentiment_report(spark, data_dir).select(
        "author", *(f"{label}_share" for label in sentiment.SENTIMENT_LABELS)
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity mention, with its session's author and timestamp."""
    tagged = Chat(spark, data_dir).session_entities()
    return tagged.select("author", "created_at", F.explode("entities").alias("entity"))


def author_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per author and entity, without a top-N limit."""
    return entities.count_mentions(Chat(spark, data_dir).session_entities(), "author")


def author_entity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the mention counts of each author's top entities by that author's highest count."""
    return author_entity_clouds(spark, data_dir).select("author", "entity", "weight")


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each sample."""
    return sample_skewness_kurtosis(spark, data_dir).select("sample_id", "skewness")


def sample_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess kurtosis of each sample."""
    return sample_skewness_kurtosis(spark, data_dir).select("sample_id", "kurtosis")

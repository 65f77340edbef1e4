"""Named entity extraction, mention counts and co-occurrence statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.functions.arrays import bind
from chatshelf.functions.text import tokenize
from chatshelf.operators.cooccurrence import count_cooccurrences
from chatshelf.operators.inference import ModelLoader, apply_model
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.operators.ranking import number_rows, top_per_group
from chatshelf.operators.sentiment import sentiment_count_columns
from chatshelf.operators.sessions import (
    SEGMENT_KEY,
    SESSION_KEY,
    TIME_RANGE_KEY,
    cumulative_segment_window,
)
from chatshelf.operators.words import WordRows, flag_listed_words
from chatshelf.runtime.partitioning import ROW_ID
from chatshelf.runtime.scratch import materialize

WORD_CLOUD_SIZE = 20

Tagger = DataFrame | ModelLoader


def with_entities(
    texts: DataFrame, tagger: Tagger, text_col: str = "content"
) -> DataFrame:
    """Add ``entities``: the named entities in ``text_col``, in order and including duplicates.

    ``tagger`` is either a DataFrame with a ``phrase`` column or a function that loads a model
    returning a list of entities per text (see ``inference.apply_model``).
    """
    if isinstance(tagger, DataFrame):
        return _match_phrases(texts, tagger, text_col)
    return texts.withColumn(
        "entities", apply_model(F.col(text_col), tagger, "array<string>")
    )


def entity_word_features(phrases: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the entity phrases with the ``in_name`` feature set to true."""
    return phrases.selectExpr(
        "explode(split(phrase, ' ')) AS word", "true AS in_name"
    ).distinct()


def session_entities(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``SESSION_KEY``, ``created_at`` and partial ``entities`` lists, with any number of rows per session.

    ``words`` holds the words of session segments, with the feature from :func:`entity_word_features`. A non-entity
    word ends any match, so the spans between such words are matched independently, without assembling the full
    session. Only each segment's boundary spans are combined with those of the session's other segments, along with
    one separator word if any lies between them. Without ``n_pieces``, every segment is assumed to have neighbors.
    """
    breaks = F.count_if(F.col("in_name").isNull())
    running_window = cumulative_segment_window()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_breaks = words.filter("word IS NOT NULL").withColumns(
        {"breaks": breaks.over(running_window), "total": breaks.over(full_window)}
    )
    is_multi_segment = "n_pieces > 1" if "n_pieces" in words.columns else "true"
    at_boundary = F.expr(
        f"{is_multi_segment} AND (in_name IS NULL OR breaks IN (0, total))"
    )
    # Give each span its own grouping key so that matching needs no additional shuffle.
    span_key = F.struct(
        "session_no", F.when(~at_boundary, F.struct("_slot", "breaks"))
    ).alias("_stretch")
    ordered_words = (
        f"sort_array(collect_list(struct(_slot, {ROW_ID}, position, word))).word"
    )
    spans = (
        with_breaks.filter(f"in_name OR ({is_multi_segment} AND breaks = 1)")
        .select(*SEGMENT_KEY, "created_at", span_key, ROW_ID, "position", "word")
        .repartition(*TIME_RANGE_KEY)
        .groupBy(*SESSION_KEY, "created_at", "_stretch")
        .agg(F.expr(f"array_join({ordered_words}, ' ') AS content"))
    )
    return _match_phrases(spans, phrases, "content").select(
        *SESSION_KEY, "created_at", "entities"
    )


def session_entity_sets(tagged: DataFrame) -> DataFrame:
    """Collect distinct ``entities`` per session from :func:`session_entities`, omitting sessions with none."""
    mentions = tagged.select(*SESSION_KEY, F.explode("entities").alias("entity"))
    return mentions.groupBy(SESSION_KEY).agg(F.collect_set("entity").alias("entities"))


def _match_phrases(texts: DataFrame, phrases: DataFrame, text_col: str) -> DataFrame:
    """Find non-overlapping, leftmost-longest matches of the given phrases.

    Words are first joined to the first word of each phrase, so candidate n-grams are only built and
    looked up at positions where a phrase could start.
    """
    phrases = phrases.selectExpr("phrase AS word", "size(split(phrase, ' ')) AS length")
    max_length = phrases.selectExpr("coalesce(max(length), 1)").first()[0]
    first_words = phrases.selectExpr(
        "substring_index(word, ' ', 1) AS word", "length"
    ).distinct()

    rows = WordRows(
        texts, tokenize(F.col(text_col)), first_words, look_ahead=max_length
    )
    ngram = F.expr(
        "if(size(ahead) >= length, array_join(slice(ahead, 1, length), ' '), NULL)"
    )
    candidates = (
        rows.words.filter("length IS NOT NULL OR position = 0")
        .withColumn("word", ngram)
        .drop("ahead")
    )
    flagged = flag_listed_words(candidates, phrases.distinct(), "is_match").filter(
        "is_match OR position = 0"
    )
    matches = F.expr(
        "sort_array(collect_list(struct(position, -length AS rank, word)) FILTER (WHERE is_match))"
    )
    return rows.regroup(
        flagged,
        bind(matches, lambda arr: _remove_overlapping_matches(arr, max_length)).alias(
            "entities"
        ),
    )


def _remove_overlapping_matches(matches: Column, max_length: int) -> Column:
    """Greedily select non-overlapping phrases from matches sorted by position, then by descending length.

    Matches are serialized with one line per word of the text. A regex takes the first match on a line and
    skips the lines it covers, which runs in linear time even for long chains of overlapping matches.
    """

    def serialize_match(match: Column, index: Column) -> Column:
        next_offset = F.least(
            F.get(matches, index + 1)["position"] - match["position"], F.lit(max_length)
        )
        length = (-match["rank"]).cast("string")
        return F.concat(
            length,
            F.lit(" "),
            match["word"],
            F.lit("\t"),
            F.repeat(F.lit("\n"), next_offset),
        )

    covered_lines = "|".join(
        rf"{length} (?:[^\n]*\n){{{length}}}" for length in range(1, max_length + 1)
    )
    pattern = rf"(?=\d+ ([^\t]+))(?:{covered_lines})"
    return F.regexp_extract_all(
        F.array_join(F.transform(matches, serialize_match), ""), F.lit(pattern), 1
    )


def count_mentions(tagged: DataFrame, *keys: str) -> DataFrame:
    """Count the ``mentions`` of each ``entity``, overall or per key. Rows with a null key are dropped."""
    mentions = tagged.select(*keys, F.explode("entities").alias("entity")).dropna(
        subset=list(keys)
    )
    return mentions.groupBy(*keys, "entity").agg(F.count("*").alias("mentions"))


def rank_entities(tagged: DataFrame) -> DataFrame:
    """Return every mentioned entity with its ``mentions`` count and overall rank (``place``)."""
    return number_rows(count_mentions(tagged), [F.desc("mentions"), "entity"])


def author_clouds(tagged: DataFrame, size: int = WORD_CLOUD_SIZE) -> DataFrame:
    """Return each author's most mentioned entities, with ``weight`` relative to that author's top entity."""
    top = top_per_group(
        count_mentions(tagged, "author"),
        ["author"],
        [F.desc("mentions"), "entity"],
        size,
    )
    weight = F.col("mentions") / F.max("mentions").over(Window.partitionBy("author"))
    return top.select("author", "place", "entity", "mentions", weight.alias("weight"))


def aggregate_entity_sentiment(annotated: DataFrame) -> DataFrame:
    """Compute sentiment counts and ``net_sentiment`` over the ``sessions`` that mention each entity."""
    return (
        annotated.select(
            "sentiment_label", F.explode(F.array_distinct("entities")).alias("entity")
        )
        .groupBy("entity")
        .agg(F.count("*").alias("sessions"), *sentiment_count_columns())
        .withColumn("net_sentiment", F.expr("(positive - negative) / sessions"))
    )


def compute_entity_overlaps(tagged: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity (``overlap``) of each entity pair that shares a text."""
    members = F.sort_array(F.array_distinct("entities")).alias("members")
    sets = materialize(tagged.groupBy(members).agg(F.count("*").alias("weight")))
    totals = materialize_if_large(
        sets.selectExpr("explode(members) AS entity", "weight")
        .groupBy("entity")
        .sum("weight")
    )
    pairs = count_cooccurrences(sets)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, totals.toDF(side, f"texts_{side}"), side)
    return pairs.selectExpr(
        "a AS entity_a",
        "b AS entity_b",
        "together",
        "together / (texts_a + texts_b - together) AS overlap",
    )

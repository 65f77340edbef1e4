"""Input tables and pipeline stages shared by the chat jobs, from raw messages to prepared sessions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators import entities, gifs, profanity, sentiment, sessions, words
from chatshelf.operators.glossary import (
    WordLookup,
    merge_word_features,
    count_raw_words,
)
from chatshelf.runtime.partitioning import fits_broadcast, ensure_min_parallelism
from chatshelf.runtime.scratch import materialize, materialize_with_metrics
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.tables import read_table
from chatshelf.sources.word_lists import read_lexicon


@dataclass
class Chat:
    """Pipeline stages for the chat in a data directory. Each stage is built lazily on first access."""

    spark: SparkSession
    data_dir: str
    settings: ChatSettings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def messages(self) -> DataFrame:
        """The raw messages, filtered to ``settings.authors`` if set."""
        messages = self.table("messages")
        authors = self.settings.authors
        return (
            messages
            if authors is None
            else messages.filter(messages["author"].isin(list(authors)))
        )

    @cached_property
    def stop_words(self) -> DataFrame:
        """The stop words for the chat's language, plus ``settings.extra_stop_words``."""
        return words.build_stop_list(
            self.table("stop_words"),
            self.settings.language,
            self.settings.extra_stop_words,
        )

    @cached_property
    def lemmas(self) -> DataFrame:
        """The lookup table mapping each known word to its lemma words."""
        return words.build_lemma_dictionary(self.table("word_forms"))

    @cached_property
    def lexicon(self) -> DataFrame:
        """The profanity lexicon."""
        if self.settings.lexicon_file:
            return read_lexicon(self.spark, self.settings.lexicon_file)
        return words.lexicon_from_lines(self.table("profanity_lines"))

    @cached_property
    def links(self) -> DataFrame:
        """The GIF links, extracted from raw messages because cleaning removes them."""
        return gifs.extract_posted_links(self.messages, self.settings.gif_host)

    @cached_property
    def link_targets(self) -> DataFrame:
        """The current image URL for each fetched page."""
        return gifs.link_targets(ensure_min_parallelism(self.table("link_pages")))

    @cached_property
    def resolved_links(self) -> DataFrame:
        """The GIF links with their resolved image URLs."""
        return gifs.resolve_links(self.links, self.link_targets)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned messages."""
        return self.settings.clean(ensure_min_parallelism(self.messages))

    @cached_property
    def _stored_with_totals(self) -> tuple[DataFrame, dict[str, int]]:
        return materialize_with_metrics(self.cleaned, n_messages=F.count("*"))

    @cached_property
    def stored(self) -> DataFrame:
        """The cleaned messages, materialized so that multi-pass jobs clean them only once."""
        return self._stored_with_totals[0]

    @cached_property
    def session_sizes(self) -> DataFrame:
        """Statistics for all sessions, without their text."""
        return sessions.compute_session_stats(self.cleaned, self.settings.rule)

    @cached_property
    def merged(self) -> DataFrame:
        """All sessions, with their concatenated text."""
        _, metrics = self._stored_with_totals
        return sessions.merge_sessions(
            self.stored, self.settings.rule, metrics["n_messages"]
        )

    @cached_property
    def kept(self) -> DataFrame:
        """The sessions with at least ``settings.min_words`` words."""
        return sessions.drop_short_sessions(self.merged, self.settings.min_words)

    @cached_property
    def kept_pieces(self) -> DataFrame:
        """The messages of sessions with at least ``settings.min_words`` words, split into segments."""
        return sessions.build_session_segments(
            self.stored, self.settings.rule, self.settings.min_words
        )

    @cached_property
    def word_counts(self) -> DataFrame:
        """The frequency of each raw word."""
        return count_raw_words(self.stored)

    def glossary(self, *word_features: DataFrame) -> WordLookup:
        """Build a lookup from the chat's words to their lemmas and the given word features."""
        return WordLookup(
            self.stored,
            self.stop_words,
            self.table("word_forms"),
            word_features,
            self.word_counts,
        )

    def normalize(self, merged_sessions: DataFrame) -> DataFrame:
        """Lemmatize the text of merged sessions and remove stop words."""
        return self.glossary().with_normalized(
            merged_sessions.select(*sessions.TIME_RANGE_KEY, "created_at", "content")
        )

    @cached_property
    def prepared(self) -> DataFrame:
        """The filtered, normalized sessions. They retain their key, so annotating them needs no further shuffle."""
        return self.normalize(self.kept)

    def prepared_words(
        self, *word_features: DataFrame, regroup_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return each ``word`` of the prepared sessions with its segment and features. Removed words are null.

        Words are read directly from the messages, so the full session text is never assembled.
        """
        return self.glossary(*word_features).words(self.kept_pieces, regroup_by)

    def marked_words(self) -> DataFrame:
        """Return the prepared words with a profanity flag."""
        return self.prepared_words(profanity.lexicon_word_features(self.lexicon))

    def model_or_default(
        self, model: sentiment.SentimentModel | None
    ) -> sentiment.SentimentModel:
        """Return ``model``, falling back to the ``sentiment_weights`` table."""
        return self.table("sentiment_weights") if model is None else model

    def tagger_or_default(self, tagger: entities.Tagger | None) -> entities.Tagger:
        """Return ``tagger``, falling back to the ``entity_phrases`` table."""
        return self.table("entity_phrases") if tagger is None else tagger

    def classify(
        self,
        texts: DataFrame,
        model: sentiment.SentimentModel | None = None,
        text_column: str = "content",
    ) -> DataFrame:
        """Add sentiment predictions for ``text_column``."""
        return sentiment.classify(
            texts, self.model_or_default(model), text_column, self.settings.class_order
        )

    def tag(
        self,
        texts: DataFrame,
        tagger: entities.Tagger | None = None,
        text_column: str = "content",
    ) -> DataFrame:
        """Add the named entities found in ``text_column``."""
        return entities.with_entities(
            texts, self.tagger_or_default(tagger), text_column
        )

    def session_moods(
        self,
        model: sentiment.SentimentModel | None = None,
        count_hits: bool = False,
        piece_words: DataFrame | None = None,
    ) -> DataFrame:
        """Return each prepared session's sentiment, plus profanity ``hits`` and total ``words`` if ``count_hits``.

        A word weight table is applied per segment; full sessions are assembled only for text-based models.
        Pass ``piece_words`` to reuse :meth:`prepared_words` output that already has the required features.
        """
        model = self.model_or_default(model)
        class_order = self.settings.class_order
        if not isinstance(model, DataFrame):
            texts = (
                profanity.with_hit_counts(self.prepared, self.lexicon)
                if count_hits
                else self.prepared
            )
            return self.classify(texts, model)
        word_features = [sentiment.word_weight_features(model)]
        aggregates = {}
        if count_hits:
            word_features = [
                *word_features,
                profanity.lexicon_word_features(self.lexicon),
            ]
            aggregates = profanity.hit_aggregates()
        if piece_words is None:
            piece_words = self.prepared_words(*word_features)
        return sentiment.with_labels(
            sentiment.score_sessions(piece_words, class_order, **aggregates),
            class_order,
        )

    def session_entities(
        self,
        tagger: entities.Tagger | None = None,
        one_row_each: bool = False,
        piece_words: DataFrame | None = None,
    ) -> DataFrame:
        """Return all mentions of ``entities`` in the prepared sessions, possibly in several rows per session.

        With ``one_row_each``, a session has a single row that lists each of its entities at least once.
        A phrase table is applied per segment; full sessions are assembled only for text-based taggers.
        Pass ``piece_words`` to reuse :meth:`prepared_words` output that already has the required feature.
        """
        tagger = self.tagger_or_default(tagger)
        if not isinstance(tagger, DataFrame):
            return self.tag(self.prepared, tagger)
        if piece_words is None:
            piece_words = self.prepared_words(entities.entity_word_features(tagger))
        tagged = entities.session_entities(piece_words, tagger)
        return entities.session_entity_sets(tagged) if one_row_each else tagged


class StagedChat(Chat):
    """A chat pipeline for jobs that build all reports. Small results are materialized to avoid rescanning messages."""

    @cached_property
    def links(self) -> DataFrame:
        """The GIF links, materialized because they are read twice: to find hot keys and to resolve the links."""
        return materialize(super().links)

    @cached_property
    def word_counts(self) -> DataFrame:
        """The raw word frequencies, materialized because they provide both the vocabulary and the hot keys."""
        return materialize(super().word_counts)

    def moods_and_entities(
        self,
        model: sentiment.SentimentModel | None = None,
        tagger: entities.Tagger | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`session_moods` with profanity counts, and :meth:`session_entities`.

        Sessions with a null author may be omitted. If ``model`` and ``tagger`` are both tables, a query
        that reads both results performs the word lookup only once.
        """
        model = self.model_or_default(model)
        tagger = self.tagger_or_default(tagger)
        shared_words = None
        if isinstance(model, DataFrame) and isinstance(tagger, DataFrame):
            word_flags = merge_word_features(
                profanity.lexicon_word_features(self.lexicon),
                entities.entity_word_features(tagger),
            )
            # A large phrase table is matched in a separate query, which shares no shuffle with the sentiment query.
            regroup_by = sessions.SEGMENT_KEY if fits_broadcast(tagger) else ()
            shared_words = self.prepared_words(
                sentiment.word_weight_features(model), word_flags, regroup_by=regroup_by
            )
            # Spark reuses a shuffle exchange only if its consumers read the same rows and columns.
            shared_words = shared_words.filter("author IS NOT NULL").drop("n_pieces")
        classified = self.session_moods(
            model, count_hits=True, piece_words=shared_words
        )
        return classified, self.session_entities(tagger, piece_words=shared_words)

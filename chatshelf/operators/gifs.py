"""GIF link extraction, image URL resolution and usage statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.links import (
    GIF_HOST,
    first_link,
    image_markup,
    mentions_host,
    meta_content,
    unescape_html,
)
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.operators.ranking import top_per_group
from chatshelf.runtime.literals import distinct_values_table
from chatshelf.runtime.scratch import materialize

LEADERBOARD_SIZE = 20

_SUCCESS_FILTER = "http_status = 200"


def extract_preview_images(pages: DataFrame) -> DataFrame:
    """Return ``(url, fetched_at, gif_url)`` for successful fetches only, as error pages contain unrelated images."""
    escaped = pages.filter(_SUCCESS_FILTER).select(
        "url", "fetched_at", meta_content(F.col("html")).alias("gif_url")
    )
    return escaped.withColumn("gif_url", unescape_html(F.col("gif_url")))


def newest_targets(targets: DataFrame) -> DataFrame:
    """Return the latest ``(url, gif_url, fetched_at)`` for each URL, breaking ties by the smallest ``gif_url``.

    The aggregation is associative, so it can be applied to batches in any order.
    """
    fetched_at = F.col("fetched_at")
    gif_url = F.col("gif_url")
    age = F.expr("TIMESTAMP_NTZ '1970-01-01'") - fetched_at
    latest = F.min(
        F.struct(fetched_at.isNull(), age, gif_url.isNull(), gif_url, fetched_at)
    )
    return (
        targets.groupBy("url")
        .agg(latest.alias("best"))
        .select("url", "best.gif_url", "best.fetched_at")
    )


def extract_fetch_results(pages: DataFrame) -> DataFrame:
    """Like :func:`extract_preview_images`, but keep failed fetches with null ``gif_url`` and ``fetched_at``."""
    succeeded = F.expr(_SUCCESS_FILTER)
    fetches = pages.select(
        "url",
        F.when(succeeded, meta_content(F.col("html"))).alias("gif_url"),
        F.when(succeeded, F.col("fetched_at")).alias("fetched_at"),
    )
    return fetches.withColumn("gif_url", unescape_html(F.col("gif_url")))


def link_targets(pages: DataFrame) -> DataFrame:
    """Return the latest ``gif_url`` and ``fetched_at`` per fetched URL. Both are null if no fetch succeeded."""
    return newest_targets(extract_fetch_results(pages))


def extract_posted_links(messages: DataFrame, host: str = GIF_HOST) -> DataFrame:
    """Return ``(id, author, link)`` for each raw message that mentions the host. ``link`` may be null."""
    content = F.col("content")
    return messages.filter(mentions_host(content, host)).select(
        "id", "author", first_link(content, host).alias("link")
    )


def resolve_links(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each link's ``gif_url`` from :func:`link_targets`, or null if the link is unresolved."""
    images = materialize_if_large(targets.selectExpr("url AS link", "gif_url"))
    return lookup_join(links, images, "link").select(*links.columns, "gif_url")


def count_gif_uses(resolved: DataFrame) -> DataFrame:
    """Return ``(author, gif_url, uses)``, counting different links to the same image together."""
    valid = resolved.filter("author IS NOT NULL AND gif_url IS NOT NULL")
    return valid.groupBy("author", "gif_url").agg(F.count("*").alias("uses"))


def top_gifs(uses: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return ``(author, place, gif_url, uses)`` for each author's most used images."""
    ranked = top_per_group(uses, ["author"], [F.desc("uses"), "gif_url"], size)
    return ranked.select("author", "place", "gif_url", "uses")


def build_leaderboards(uses: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return :func:`top_gifs` with image ``markup`` and each author's ``distinct_gifs`` before the size limit."""
    uses = materialize(uses)
    gif_counts = uses.groupBy("author").agg(F.count("*").alias("distinct_gifs"))
    return (
        top_gifs(uses, size)
        .join(gif_counts, "author")
        .withColumn("markup", image_markup(F.col("gif_url")))
    )


def author_gif_totals(resolved: DataFrame, authors: Sequence[str]) -> DataFrame:
    """Count messages at each link resolution stage per listed author, including authors with no messages."""
    totals = resolved.groupBy("author").agg(
        F.count("*").alias("candidates"),
        F.count("link").alias("linked"),
        F.count("gif_url").alias("resolved"),
        F.count_distinct("gif_url").alias("distinct_gifs"),
    )
    return (
        distinct_values_table(resolved.sparkSession, authors, "author string")
        .join(totals, "author", "left")
        .fillna(0)
    )


def compute_gif_popularity(resolved: DataFrame) -> DataFrame:
    """Compute each image's total ``uses``, distinct ``links`` and ``authors`` counts, and ``top_author``."""
    counts = (
        resolved.filter("gif_url IS NOT NULL")
        .groupingSets(
            [["gif_url", "link"], ["gif_url", "author"]], "gif_url", "link", "author"
        )
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy("gif_url").agg(
        F.expr("sum(n) FILTER (WHERE link IS NOT NULL) AS uses"),
        F.count("link").alias("links"),
        F.count("author").alias("authors"),
        F.expr(
            "min_by(author, struct(-n, author)) FILTER (WHERE author IS NOT NULL) AS top_author"
        ),
    )


def find_unfetched_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(link, uses, attempts, last_attempt)`` for posted links with no successful fetch."""
    link_counts = (
        links.filter("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("uses"))
    )
    fetch_stats = pages.groupBy(F.col("url").alias("link")).agg(
        F.expr(f"bool_or({_SUCCESS_FILTER}) AS fetched"),
        F.count_distinct("fetched_at").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
    )
    unfetched = link_counts.join(fetch_stats, "link", "left").filter(
        "fetched IS NOT TRUE"
    )
    return unfetched.selectExpr(
        "link", "uses", "coalesce(attempts, 0) AS attempts", "last_attempt"
    )

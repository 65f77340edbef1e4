"""Jobs that analyze the GIFs posted in the chat. They read ``messages`` and ``link_pages``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chatshelf.operators import gifs
from chatshelf.plans.chat import Chat
from chatshelf.runtime.scratch import output_path
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.author_reports import (
    PER_AUTHOR_FOLDER_DIGITS,
    SHARED_FOLDER_DIGITS,
    publish_author_reports,
    read_author_reports,
)
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import publish_table
from chatshelf.sources.web_pages import MAX_CONNECTIONS, Fetcher, fetch_pages, http_get

# Authors included in per-author jobs when no author list is given.
DEFAULT_AUTHORS = (
    "user1",
    "user2",
    "user3",
    "user4",
    "user5",
    "user6",
    "user7",
    "user8",
    "user9",
)


def page_preview_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the preview image of every successfully fetched page."""
    return gifs.extract_preview_images(read_table(spark, data_dir, "link_pages"))


def resolve_gif_links(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return the messages that mention the GIF host, each with its first link and the resolved image URL."""
    return Chat(spark, data_dir, settings).resolved_links


def gif_leaderboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
    folder_digits: int = SHARED_FOLDER_DIGITS,
    size: int = gifs.LEADERBOARD_SIZE,
) -> DataFrame:
    """Write a report of each author's most used GIFs (20 by default), replacing any previous reports."""
    path = output_path(spark, output_dir, "gif_leaderboards")
    reports = gifs.build_leaderboards(
        gifs.count_gif_uses(Chat(spark, data_dir, settings).resolved_links), size
    )
    publish_author_reports(reports, path, folder_digits)
    return read_author_reports(spark, path)


def write_gif_reports_by_author(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
) -> DataFrame:
    """Write the GIF reports to one directory per author for sharing. Many authors produce many small files."""
    reports = gif_leaderboards(
        spark, data_dir, output_dir, settings, PER_AUTHOR_FOLDER_DIGITS
    )
    return reports.select("author", "place", "uses", "markup")


def with_default_authors(settings: ChatSettings) -> ChatSettings:
    """Return the settings with ``authors`` defaulting to ``DEFAULT_AUTHORS`` if unset."""
    return (
        replace(settings, authors=DEFAULT_AUTHORS)
        if settings.authors is None
        else settings
    )


def listed_author_gif_totals(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Count GIF messages, links and distinct images per listed author, with zeros for authors who have none."""
    settings = with_default_authors(settings)
    return gifs.author_gif_totals(
        Chat(spark, data_dir, settings).resolved_links, settings.authors
    )


def gif_popularity(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Compute how often and how widely each GIF is used, and who uses it most."""
    return gifs.compute_gif_popularity(Chat(spark, data_dir, settings).resolved_links)


def link_fetch_backlog(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return the posted links that were never fetched successfully, with their use and fetch attempt counts."""
    chat = Chat(spark, data_dir, settings)
    return gifs.find_unfetched_links(chat.links, chat.table("link_pages"))


def fetch_link_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
    fetch: Fetcher = http_get,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch every distinct posted link over HTTP and append the responses, including failures, to ``link_pages``.

    Earlier fetches are retained, so a failure never removes a link's resolved image. Returns this run's fetches.
    """
    pages = fetch_pages(Chat(spark, data_dir, settings).links, fetch, connections)
    return publish_table(
        pages, output_path(spark, output_dir, "link_pages"), full=False
    )

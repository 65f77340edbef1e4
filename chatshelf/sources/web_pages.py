"""Fetch linked web pages in parallel on the executors."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame

from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.sources.tables import SCHEMAS

Fetcher = Callable[[str], tuple[int, str | None]]

TIMEOUT_SECONDS = 10
# Most links point to the same host, so this is effectively the concurrency limit for that host.
MAX_CONNECTIONS = 32

# Maximum number of pages a task buffers in memory before yielding them to Spark.
_PAGES_PER_BATCH = 256
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def http_get(url: str) -> tuple[int, str]:
    """Return the HTTP status and response body for a URL, following redirects."""
    try:
        response = urllib.request.urlopen(
            quote(url, safe=_URL_PUNCTUATION), timeout=TIMEOUT_SECONDS
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def fetch_pages(
    links: DataFrame, fetch: Fetcher = http_get, max_connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Fetch each distinct ``link`` once and return ``link_pages`` rows. The status is null if the fetcher raises.

    ``max_connections`` limits concurrency across the cluster. Every action on the result repeats the requests, so
    materialize it before use.
    """
    n_tasks = min(max_connections, get_shuffle_partitions(links))

    def try_fetch(url: str) -> tuple:
        try:
            status, html = fetch(url)
        except Exception:
            status, html = None, None
        return url, datetime.now(UTC).replace(tzinfo=None), status, html

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_connections // n_tasks) as pool:
            for batch in batches:
                for start in range(0, len(batch), _PAGES_PER_BATCH):
                    pages = pool.map(
                        try_fetch, batch["link"][start : start + _PAGES_PER_BATCH]
                    )
                    yield pd.DataFrame(
                        pages, columns=["url", "fetched_at", "http_status", "html"]
                    )

    distinct_links = links.select("link").dropna().distinct()
    return distinct_links.repartition(n_tasks, "link").mapInPandas(
        fetch_batches, SCHEMAS["link_pages"]
    )

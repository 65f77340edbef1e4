"""Tests for web page fetching with stubbed HTTP responses."""

import io
import urllib.error
import urllib.request
from email import message_from_string
from pathlib import Path

from chatshelf.operators.gifs import link_targets
from chatshelf.plans.gifs import fetch_link_pages, link_fetch_backlog, resolve_gif_links
from chatshelf.sources.tables import read_table
from chatshelf.sources.web_pages import http_get
from tests.helpers import assert_same_rows, make_message, write_table


def test_each_link_is_fetched_once_and_failures_are_recorded(
    spark, awkward_dir, tmp_path
):
    def fake_fetch(url):
        link_id = int(url.rpartition("/")[2])
        with Path(tmp_path, "requests").open("a") as request_log:
            request_log.write(str(link_id))
        if link_id == 0:
            raise RuntimeError("a fetcher's own kind of failure")
        return (
            404 if link_id == 1 else 200
        ), f'<meta property="og:image" content="{link_id}.gif">'

    pages_df = fetch_link_pages(spark, awkward_dir, str(tmp_path), fetch=fake_fetch)
    assert_same_rows(
        pages_df.select("http_status"), zip([None, 404, 200, 200, 200, 200])
    )
    targets_df = link_targets(read_table(spark, str(tmp_path), "link_pages"))
    assert_same_rows(
        targets_df.select("gif_url"),
        zip([None, None, "2.gif", "3.gif", "4.gif", "5.gif"]),
    )
    assert sorted((tmp_path / "requests").read_text()) == list("012345")


def test_failed_refetch_keeps_the_image_and_counts_as_an_attempt(spark, tmp_path):
    def fake_fetch(url):
        return (
            200 if url.endswith("good") else 503
        ), '<meta property="og:image" content="x.gif">'

    def raise_timeout(url):
        raise TimeoutError

    links = ["https://gifs.example/good", "https://gifs.example/bad"]
    write_table(
        tmp_path,
        "messages",
        [
            make_message(message_id, "ann", link, None)
            for message_id, link in enumerate(links)
        ],
    )
    for fetch in (fake_fetch, raise_timeout):
        fetch_link_pages(
            spark, str(tmp_path), str(tmp_path), fetch=fetch, connections=1
        )
    assert_same_rows(
        resolve_gif_links(spark, str(tmp_path)).select("id", "gif_url"),
        [(0, "x.gif"), (1, None)],
    )
    assert_same_rows(
        link_fetch_backlog(spark, str(tmp_path)).select("link", "attempts"),
        [(links[1], 2)],
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        assert url == "https://gifs.example/%D0%B6-%D0%B6?a=1"
        headers = message_from_string("Content-Type: text/html; charset=windows-1251")
        raise urllib.error.HTTPError(
            url, 410, "Gone", headers, io.BytesIO("нет".encode("cp1251"))
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://gifs.example/ж-%D0%B6?a=1") == (410, "нет")

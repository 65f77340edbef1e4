from chatshelf.functions import links
from tests.helpers import evaluate_column_function

GOOD_META_TAG = '<meta property="og:image" content="good">'
BAD_META_TAG = '<meta property="og:image" content="bad">'

# Synthetic HTML pages, some intentionally malformed.
EXPECTED_IMAGE_BY_HTML = {
    GOOD_META_TAG + BAD_META_TAG: "good",
    "<META CONTENT = 'a>b'\n PROPERTY=og:image >": "a>b",
    '<meta data-content="bad" property="og:image"content=" good "/>': " good ",
    '<meta title=\'content="bad"\' property="og:image" content=good>': "good",
    '<meta property="og:image" content="">' + BAD_META_TAG: "",
    '<meta property="og:image">' + BAD_META_TAG: None,
    '<meta property="og:image:width" content="1"><meta name="og:image" content="bad">': None,
    '<meta property="OG:IMAGE" content="bad"><metadata property="og:image" content="bad">': None,
    f"<!-- {BAD_META_TAG} --><SCRIPT>let tag = '{BAD_META_TAG}'</script >{GOOD_META_TAG}": "good",
    f"<!-- <script> -->{GOOD_META_TAG}</script>": "good",
    f"<script><!--</script>{GOOD_META_TAG}-->": "good",
    f"<a title='{BAD_META_TAG}'>1 < 2, isn't it</a>{GOOD_META_TAG}": "good",
    f"<!-- {BAD_META_TAG}": None,
    '<meta property="og:image" content="bad': None,
    "<a " * 200_000: None,
    "<p>text</p>" * 100_000 + GOOD_META_TAG: "good",
    None: None,
}


def test_preview_image_extraction_matches_browser_parsing(spark):
    assert evaluate_column_function(
        spark, links.meta_content, EXPECTED_IMAGE_BY_HTML
    ) == list(EXPECTED_IMAGE_BY_HTML.values())


def test_character_references_are_decoded_once(spark):
    expected_by_input = {
        "&amp;lt; &lt;&gt;&quot;&apos;": "&lt; <>\"'",
        "&#38;amp; &#x416;&#00129418;&#XFEFF;": "&amp; Ж🦊\ufeff",
        "&#0;&#xD800;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "\ufffd" * 4,
        "a&b=1&copy;&#;&amp": "a&b=1&copy;&#;&amp",
        "": "",
        None: None,
    }
    assert evaluate_column_function(
        spark, links.unescape_html, expected_by_input
    ) == list(expected_by_input.values())


def test_host_is_matched_loosely_but_links_exactly(spark):
    texts = [
        "see http://gifs.example/a, https://gifs.example/b",
        "https://media.gifs.example/a",
        "https://gifs-example/a https://gifs.example/\u00a0",
        "gifs\nexample GIFS.EXAMPLE",
    ]
    assert evaluate_column_function(spark, links.mentions_host, texts) == [
        True,
        True,
        True,
        False,
    ]
    assert evaluate_column_function(spark, links.first_link, texts) == [
        "http://gifs.example/a,",
        None,
        None,
        None,
    ]


def test_image_markup_escapes_url(spark):
    expected = '<img src="a?b=&quot;&lt;1&gt;&quot;&amp;c=\'" width="700">'
    assert evaluate_column_function(
        spark, links.image_markup, ['a?b="<1>"&c=\'', None]
    ) == [expected, None]

"""Column expressions for extracting GIF links, parsing the linked pages and building image markup."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatshelf.functions.text import WORD

GIF_HOST = "gifs.example"
PREVIEW_PROPERTY = "og:image"
IMAGE_WIDTH = 700

# Named character references common to XML and HTML.
NAMED_REFERENCES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

# Quantifiers are possessive and unclosed markup consumes the rest of the input, so matching takes linear time.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_TAG = rf"<[a-z][^\s/>]*+{_REST_OF_TAG}"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)"
_REFERENCE = rf"&({'|'.join(NAMED_REFERENCES)}|#[0-9]++|#[xX][0-9a-fA-F]++);"


def mentions_host(text: Column, host: str = GIF_HOST) -> Column:
    """Check whether the text contains the hostname. Deliberately loose: a dot matches any non-newline character."""
    return text.rlike(r"[^\n]".join(re.escape(part) for part in host.split(".")))


def first_link(text: Column, host: str = GIF_HOST) -> Column:
    """Extract the first http(s) link to a page on exactly this host, or null if there is none."""
    return F.regexp_substr(text, F.lit(f"https?://{re.escape(host)}/{WORD}"))


def meta_content(html: Column, meta_property: str = PREVIEW_PROPERTY) -> Column:
    """Extract the still-escaped ``content`` of the first matching ``meta`` tag outside comments and scripts."""
    name = f"(?-i:{re.escape(meta_property)})"
    target_tag = rf"""<meta(?=[\s/])(?={_attribute_prefix_pattern("property")}(?:"{name}"|'{name}'|{name}[\s>]))"""
    skipped_prefix = f"(?:[^<]++|{_COMMENT}|{_SCRIPT}|(?!{target_tag})(?:{_TAG}|<))*+"
    pattern = rf"(?is)\A{skipped_prefix}{target_tag}{_attribute_prefix_pattern('content')}((?>{_VALUE})){_REST_OF_TAG}>"
    value = F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def unescape_html(text: Column) -> Column:
    """Decode named and numeric character references in a single, non-recursive pass."""

    def decode_leading_reference(segment: Column) -> Column:
        name = F.regexp_extract(segment, rf"\A{_REFERENCE}", 1)
        reference_map = F.create_map(
            *(F.lit(part) for pair in NAMED_REFERENCES.items() for part in pair)
        )
        character = F.when(
            name.startswith("#"), _decode_numeric_reference(name)
        ).otherwise(reference_map[name])
        return F.when(name == "", segment).otherwise(
            F.concat(character, F.substr(segment, F.length(name) + 3))
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_REFERENCE})"), decode_leading_reference), ""
    )


def escape_html(text: Column) -> Column:
    """Escape text for use in a double-quoted HTML attribute."""
    for name in ("amp", "lt", "gt", "quot"):
        text = F.replace(text, F.lit(NAMED_REFERENCES[name]), F.lit(f"&{name};"))
    return text


def image_markup(url: Column, width: int = IMAGE_WIDTH) -> Column:
    """Return an ``img`` tag for the URL, or null if the URL is null."""
    return F.concat(F.lit('<img src="'), escape_html(url), F.lit(f'" width="{width}">'))


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that matches a tag's attributes up to the start of the given attribute's value."""
    start = rf"[\s/]*+{attribute}\s*+=\s*+"
    return f"(?:(?!{start}){_ATTRIBUTE})*+{start}"


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a reference such as ``#233`` or ``#xE9``. Invalid code points become U+FFFD."""
    parsed_hex = F.conv(F.regexp_extract(reference, r"\A#[xX]0*(\w{1,6})\z", 1), 16, 10)
    code_point = F.coalesce(
        F.substr(reference, F.lit(2)).try_cast("int"), parsed_hex.try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark (BOM) so the decoder does not consume a literal U+FEFF as the BOM.
    return F.decode(
        F.unhex(
            F.format_string(
                "0000FEFF%08X", F.when(is_valid, code_point).otherwise(0xFFFD)
            )
        ),
        "UTF-32",
    )

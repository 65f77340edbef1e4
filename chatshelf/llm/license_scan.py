"""License detection by canonical-form digest, using only DataFrame functions.

Canonicalization ignores case, punctuation, whitespace, list numbers, copyright lines and spelling variants,
similar to the SPDX matching guidelines. Each document is looked up in full. Since a license is usually embedded
in other text, each paragraph and line is looked up as well. Matching is exact, so a changed word prevents a match.
Every row gets its own result, even if its id is null or duplicated. Null or empty text matches no license.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.arrays import bind
from chatshelf.llm.license_texts import iter_license_texts
from chatshelf.llm.tables import document_key, temp_column_names
from chatshelf.llm.texts import text_or_empty
from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.literals import literal_table
from chatshelf.runtime.scratch import materialize

# Maps spelling variants to their canonical spelling, with spaces and punctuation already stripped.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n]{0,80}"
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|[©<\[0-9])|\(c\) *[0-9]{4}|©)[^\n]*"
_LIST_NUMBER = r"(?:[0-9]{1,2}|[a-z])[.)](?= )"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog, which maps each known ``text`` of a common license to its ``license_id``."""
    return literal_table(spark, iter_license_texts(), "license_id string, text string")


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add ``licenses`` (the sorted ids of matched licenses) and ``is_license`` (whether the full text is a license).

    If the full text matches, paragraph and line matches are ignored. ``catalog`` has the schema returned by
    :func:`build_license_catalog` and may be any size. A text listed under several ids matches all of them.
    Catalog rows with a null id or no words are ignored.
    """
    catalog = build_license_catalog(docs.sparkSession) if catalog is None else catalog
    catalog_forms = catalog.select(
        "license_id", _join_lines(_canonicalize_lines(text_or_empty())).alias("form")
    )
    catalog_forms = catalog_forms.filter(
        F.col("license_id").isNotNull() & (F.col("form") != "")
    )
    digests = materialize(
        catalog_forms.select("license_id", _digest("form")).distinct()
    )

    key_col, matches_col = temp_column_names("key", "found")
    keyed_docs = docs.withColumn(key_col, document_key())
    canonical = keyed_docs.select(
        key_col, _canonicalize_lines(text_or_empty()).alias("lines")
    )
    segments = canonical.select(
        key_col, F.posexplode_outer(_lookup_keys(F.col("lines"))).alias("unit", "form")
    )
    matches = lookup_join(
        segments.select(key_col, "unit", _digest("form")), digests, "digest", "inner"
    )
    doc_matches = matches.groupBy(key_col).agg(
        F.struct(
            F.collect_set(F.when(F.col("unit") == 0, F.col("license_id"))).alias(
                "whole"
            ),
            F.collect_set("license_id").alias("anywhere"),
        ).alias(matches_col)
    )

    full_matches, all_matches = (
        F.coalesce(F.col(matches_col)[field], F.array())
        for field in ("whole", "anywhere")
    )
    is_license = F.size(full_matches) > 0
    output_cols = {
        "licenses": F.sort_array(
            F.when(is_license, full_matches).otherwise(all_matches)
        ),
        "is_license": is_license,
    }
    return (
        keyed_docs.join(materialize(doc_matches), key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, matches_col)
    )


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize text, preserving line breaks."""
    text = F.regexp_replace(
        F.lower(text), f"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    text = F.regexp_replace(text, r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _join_lines(lines: Column) -> Column:
    """Concatenate canonical lines.

    "All rights reserved" is stripped as part of the copyright line, unless it is the entire text.
    """

    def strip_rights_reserved(text: Column) -> Column:
        return F.when(text == _RIGHTS_RESERVED_TEXT, text).otherwise(
            F.replace(text, F.lit(_RIGHTS_RESERVED_TEXT))
        )

    return bind(F.replace(lines, F.lit("\n")), strip_rights_reserved)


def _lookup_keys(lines: Column) -> Column:
    """Return the canonical forms to look up: the full text first, then its paragraphs and lines if it has several."""
    paragraphs = F.when(
        lines.contains("\n\n"), F.transform(F.split(lines, "\n\n+"), _join_lines)
    )
    single_lines = F.when(lines.contains("\n"), F.split(lines, "\n"))
    return F.concat(
        F.array(_join_lines(lines)),
        F.coalesce(paragraphs, F.array()),
        F.coalesce(single_lines, F.array()),
    )


def _digest(col_name: str) -> Column:
    return F.unhex(F.sha2(col_name, 256)).alias("digest")

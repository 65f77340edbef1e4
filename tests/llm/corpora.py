"""Small synthetic corpora and brute-force reference implementations of several operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.llm.tables import SCHEMAS
from tests.helpers import make_df

# Column names that the operators use internally.
CLASHING_NAMES = [
    "digest",
    "key",
    "version",
    "set_id",
    "size",
    "start",
    "found",
    "rules",
    "label",
    "order",
    "keep_id",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: Hashable, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with ``n_partitions`` partitions."""
    return make_df(spark, rows, "doc_id bigint, text string").repartition(n_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each set to its own name."""
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def check_and_drop_clashing_columns(df: DataFrame) -> list[dict]:
    """Assert that the ``CLASHING_NAMES`` columns are unchanged, then return the rows without them."""
    rows = df.toArrow().to_pylist()
    assert set(CLASHING_NAMES) <= set(df.columns)
    assert all(row.pop(name) == name for row in rows for name in CLASHING_NAMES)
    return rows


def write_corpus(
    spark: SparkSession, data_dir: Path, texts: Iterable[tuple], labels=(), benchmark=()
) -> str:
    """Write ``(doc_id, text)`` rows, labels and benchmark items as Parquet tables and return the directory path."""
    docs = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    for table_name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(
            make_df(spark, rows, SCHEMAS[table_name]).toArrow(),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def compute_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. Non-empty input shorter than ``width`` yields a single shingle."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_similar_set_pairs(sets: dict, threshold_percent: int = 75) -> list[tuple]:
    """Return the key pairs of non-empty sets whose Jaccard similarity is at least ``threshold_percent``."""
    pairs = combinations([key for key in sets if sets[key]], 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


def min_connected_nodes(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

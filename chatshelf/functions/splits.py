"""Deterministic, hash-based train/test splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_PERCENT = 20

TRAIN_FILTER = "split_name = 'train'"
TEST_FILTER = "split_name = 'test'"


def is_held_out(
    *keys: str, seed: int | str = SPLIT_SEED, percent: int = TEST_PERCENT
) -> Column:
    """Return true for approximately ``percent`` percent of keys.

    Unlike ``randomSplit``, this depends only on the key and seed, not on partitioning, row order or other rows.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100 < percent


def split_name(
    *keys: str, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT
) -> Column:
    """Return ``test`` for held-out keys and ``train`` otherwise."""
    return F.when(
        is_held_out(*keys, seed=seed, percent=test_percent), "test"
    ).otherwise("train")


def split_sizes() -> dict[str, Column]:
    """Return aggregate expressions for the ``n_train`` and ``n_test`` row counts."""
    return {
        "n_train": F.count_if(F.expr(TRAIN_FILTER)),
        "n_test": F.count_if(F.expr(TEST_FILTER)),
    }

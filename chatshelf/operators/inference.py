"""Distributed batch inference with caller-supplied models."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BatchModel = Callable[[list[str]], Sequence[Any]]
ModelLoader = Callable[[], BatchModel]

BATCH_SIZE = 256
# About 8,000 tokens, which a BERT-sized model can process in a few hundred megabytes of memory.
BATCH_CHARACTERS = 32_000


def apply_model(
    text: Column,
    load_model: ModelLoader,
    result_type: str,
    batch_size: int = BATCH_SIZE,
    batch_characters: int = BATCH_CHARACTERS,
) -> Column:
    """Run a model over a text column, returning null for null input.

    ``load_model`` is sent to the executors and called once per Python worker, so the model itself need not be
    picklable. The model must return one result per text. Batches are limited to ``batch_size`` texts and, except for
    single-text batches, ``batch_characters`` after padding. Texts are deduplicated within each Arrow batch.
    """
    # Use a broadcast variable as a per-worker cache: it persists across tasks and is released with the job.
    model_cache = SparkSession.active().sparkContext.broadcast([])

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if not model_cache.value:
                model_cache.value.append(load_model())
            unique_texts, results = texts.dropna().unique().tolist(), {}
            for indices in batch_indices_by_length(
                unique_texts, batch_characters, batch_size
            ):
                batch = [unique_texts[index] for index in indices]
                results.update(zip(batch, model_cache.value[0](batch), strict=True))
            yield pd.Series([results.get(item) for item in texts], dtype=object)

    # Marked non-deterministic only so that the optimizer never runs the model twice for one row.
    return F.pandas_udf(predict, result_type).asNondeterministic()(text)


def batch_indices_by_length(
    items: Sequence[Sequence], max_padded_size: int, max_items: int = BATCH_SIZE
) -> Iterator[list[int]]:
    """Yield index batches of similar-length items, limiting item count times max length to ``max_padded_size``."""
    batch = []
    for index in sorted(range(len(items)), key=lambda i: len(items[i])):
        if batch and (
            len(batch) == max_items
            or (len(batch) + 1) * len(items[index]) > max_padded_size
        ):
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch

"""Output tracking for resumable runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatshelf.sources.versions import VersionedFolder, publish_table

log = logging.getLogger(__name__)


class RunOutputs:
    """Versioned outputs in ``output_dir``. An output is complete if last published with this run's ``identity``."""

    def __init__(self, spark: SparkSession, output_dir: str, identity: str):
        self.spark = spark
        self.output_dir = output_dir
        self.identity = identity

    def path(self, output_name: str) -> str:
        """Return the path of an output's folder."""
        return f"{self.output_dir}/{output_name}"

    def is_due(self, output_name: str) -> bool:
        """Return whether an output still needs to be computed."""
        is_pending = not VersionedFolder(self.spark, self.path(output_name)).ends_with(
            self.identity
        )
        log.info(
            "%s: %s",
            output_name,
            "to be computed" if is_pending else "already finished",
        )
        return is_pending

    def store_table(
        self, output_name: str, compute_fn: Callable[[], DataFrame]
    ) -> None:
        """Compute and publish a table, unless it is already complete for this run."""
        if self.is_due(output_name):
            publish_table(compute_fn(), self.path(output_name), self.identity)

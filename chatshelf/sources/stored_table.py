"""A Parquet table that applies batches of inserts, updates and deletes exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatshelf.runtime.files import list_names, read_json, get_size_bytes, write_json
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize, short_lived_scratch
from chatshelf.sources.versions import VersionedFolder

# Number of batches between compaction checks.
COMPACTION_INTERVAL = 32

_LAYOUT_FILE = "_layout.json"


class StoredTable:
    """A merge-on-read table that stores each batch as a delta, so write cost scales with the size of the change.

    With ``keys``, reads return the latest row per key. Otherwise the table is append-only. Commits are
    idempotent by batch ID, which makes retries after an interruption safe.

    Keyed rows are partitioned by a hash of the first key, and a lookup scans only the partitions of its keys.
    The number of ``buckets`` is fixed at the first write and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compaction_interval: int = COMPACTION_INTERVAL,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.compaction_interval = compaction_interval
        self.folder = VersionedFolder(spark, path)
        self._no_changes = spark.createDataFrame(
            [], f"{schema}, _deleted boolean, _version bigint"
        ).limit(0)
        self.columns = self._no_changes.columns[:-2]
        self._first_buckets = buckets or get_shuffle_partitions(self._no_changes)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches yet."""
        return self.folder.newest() is None

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return self.folder.holds(batch_id)

    def changes(self, near: DataFrame | None = None) -> DataFrame:
        """Read the change log, including superseded rows, optionally pruned to the buckets of the keys in ``near``."""
        paths = [version.path for version in self.folder.current()]
        if paths and near is not None:
            buckets = near.select(self._bucket(self._n_buckets())).distinct().collect()
            partitions = {f"key_bucket={bucket_id}" for (bucket_id,) in buckets}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_names(self.spark, path)
                if name in partitions
            ]
        reader = self.spark.read.schema(self._no_changes.schema)
        return (
            reader.parquet(*paths, recursiveFileLookup=True)
            if paths
            else self._no_changes
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys_df``, a stored DataFrame of leading key columns."""
        changes_df = self.changes(keys_df)
        return self.current_rows(
            changes_df
            if keys_df is None
            else changes_df.join(keys_df, keys_df.columns, "left_semi")
        )

    def current_rows(self, changes_df: DataFrame) -> DataFrame:
        """Resolve :meth:`changes` to the current rows. The input must include all later versions of its rows."""
        if self.keys:
            latest_first = Window.partitionBy(*self.keys).orderBy(
                F.desc("_version"), "_deleted"
            )
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(latest_first)
            ).filter(F.col("_age") == 1)
        return changes_df.filter(~F.col("_deleted")).select(self.columns)

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition keyed rows to one task per bucket, so that a commit writes one file per bucket.

        Only needed without adaptive query execution, and unsuitable for data that is skewed on the first key.
        """
        n_buckets = self._n_buckets()
        return df.repartitionById(n_buckets, self._bucket(n_buckets).cast("int"))

    def commit(self, batch_id: str, df: DataFrame) -> None:
        """Commit a batch. A row with ``_deleted`` set to true deletes its key, unless the batch also writes that key."""
        if self.holds(batch_id):
            return
        self._write(df, batch_id, full=False)
        if self._is_worth_compacting():
            self.compact()

    def merge(
        self, batch_id: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows with distinct keys. ``merge_fn`` reduces the new and matching stored rows to one per key."""
        with short_lived_scratch(self.spark):
            if not self.is_new():
                df = materialize(df)
                df = self.read(df.select(self.keys)).unionByName(df)
            self.commit(batch_id, merge_fn(df))

    def add_totals(self, batch_id: str, totals_df: DataFrame) -> None:
        """Add a batch's totals (one row per key) to the stored totals, deleting keys whose totals all reach zero."""
        measures = [column for column in self.columns if column not in self.keys]
        sums = [F.sum(column).alias(column) for column in measures]
        all_zero = F.expr(" AND ".join(f"{column} = 0" for column in measures))
        self.merge(
            batch_id,
            totals_df,
            lambda df: df.groupBy(self.keys)
            .agg(*sums)
            .withColumn("_deleted", all_zero),
        )

    def compact(self) -> None:
        """Write the current rows as a full snapshot, so that readers can skip all earlier versions."""
        self._write(self.read(), "", full=True)

    def _n_buckets(self) -> int:
        latest = self.folder.newest()
        return (
            read_json(self.spark, f"{latest.path}/{_LAYOUT_FILE}")["buckets"]
            if latest
            else self._first_buckets
        )

    def _bucket(self, n_buckets: int) -> Column:
        first_key = self._no_changes.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(first_key.name).cast(first_key.dataType)), F.lit(n_buckets)
        )

    def _is_worth_compacting(self) -> bool:
        """Check at each interval if the deltas have reached the base size, so a rewrite is at most twice their size."""
        base, *deltas = self.folder.current()
        if not deltas or len(deltas) % self.compaction_interval:
            return False
        return sum(
            get_size_bytes(self.spark, delta.path) for delta in deltas
        ) >= get_size_bytes(self.spark, base.path)

    def _write(self, df: DataFrame, batch_id: str, full: bool) -> None:
        if "_deleted" not in df.columns:
            df = df.withColumn("_deleted", F.lit(False))
        # Tombstones only need their key columns, so set the rest to null.
        value_exprs = {
            name: name if name in self.keys else f"if(_deleted, NULL, {name})"
            for name in self.columns
        }
        cast_exprs = [
            f"cast({value_exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self._no_changes.dtypes
        ]
        with self.folder.publish(batch_id, full) as version:
            df = df.withColumn("_version", F.lit(version.number)).selectExpr(cast_exprs)
            if self.keys:
                n_buckets = self._n_buckets()
                bucketed_df = df.withColumn("key_bucket", self._bucket(n_buckets)).hint(
                    "rebalance", "key_bucket"
                )
                bucketed_df.write.partitionBy("key_bucket").parquet(version.path)
                write_json(
                    self.spark, f"{version.path}/{_LAYOUT_FILE}", {"buckets": n_buckets}
                )
            else:
                df.write.parquet(version.path)

"""SparkSession defaults tuned for this library's jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs have most stages in common, so enlarge the codegen cache and share it with streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming aggregations have no watermark, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "chatshelf", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster's settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )

"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# These settings only take effect at session startup. A streaming job builds and compiles the same plans for every
# micro-batch, so size the codegen cache to hold all generated classes and skip per-expression call site capture.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "plumeline", extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply defaults for the settings that the deployment has not configured."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | dict(extra_config or {}))
        .getOrCreate()
    )
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        _COMMON_CONFIG | (local_config if is_local(spark) else CLUSTER_CONFIG)
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")

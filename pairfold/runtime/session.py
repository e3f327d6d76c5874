"""Spark session setup and configuration helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_CONF_KEY = "spark.pairfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# These settings save time, memory and scratch space; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("pairfold")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def task_heap_bytes(spark: SparkSession) -> int:
    """Estimate executor heap bytes per running task. Errs low if executor cores are unset."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return spark._jvm.Runtime.getRuntime().maxMemory() // sc.defaultParallelism
    n_cores = int(sc.getConf().get("spark.executor.cores") or sc.defaultParallelism)
    return (sc._jsc.sc().executorMemory() << 20) // n_cores


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))

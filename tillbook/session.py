"""SparkSession setup and configuration tuned for these jobs.

All library functions also work with an externally created session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    # An overflowing sum must fail instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has row-group statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording Python call sites costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For long-running streams: keep state on disk and upload only the changelog after each micro-batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For set aggregations over high-cardinality keys. ObjectHashAggregate would fall back to internal
# sorts before and after merging, whose ordering downstream operators cannot reuse. An explicit sort
# in the query plan can be reused.
SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap streaming state partitions at one per core in local mode.

    AQE cannot coalesce state partitions, and each one writes files in every micro-batch.
    On a cluster, the configured partition count is left unchanged.
    """
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        {SHUFFLE_PARTITIONS: str(num_cores)}
        if is_local(spark) and int(num_partitions) > num_cores
        else {}
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the context keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Spark session setup, checkpointing, and concurrent execution of independent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from wattledger.functions.sql import exprs

# Required for correct results: days, months and timestamps without a time zone are all UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance tuning only, so values already set on the session take precedence.
TUNING_CONF = {
    # Joins rely on skewed partitions being split, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a small cached batch is written as hundreds of files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile longer methods, and decoding a whole record can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These can only be set at session startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Narrow rows take about 30x their shuffle size in a stage's hash tables and sort buffers.
_SHUFFLE_BYTES_PER_TASK = 16 << 20
# This much Parquet stays within the per-task limit even if it grows 8x in a shuffle.
_STORED_BYTES_PER_PARTITION = 2 << 20
# Narrow rows also take about 30x their on-disk size in a scan stage's hash table.
_STORED_BYTES_PER_SCAN = 16 << 20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return configure(builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the configuration that the operators rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in TUNING_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    _use_adaptive_broadcast_only(spark)
    return spark


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the shuffle partition count with `stored_bytes` to keep task size bounded.

    Adaptive execution coalesces small partitions, but does not split large ones before an aggregate
    or window. Shuffles therefore start with enough partitions and coalesce only up to a safe size.
    Session settings that already give smaller partitions are preserved.
    """
    conf = spark.conf
    ensure_min_shuffle_partitions(spark, stored_bytes // _STORED_BYTES_PER_PARTITION)
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(conf.get(_ADVISORY_PARTITION_SIZE_KEY)) > _SHUFFLE_BYTES_PER_TASK:
        conf.set(_ADVISORY_PARTITION_SIZE_KEY, _SHUFFLE_BYTES_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which `scale_shuffle_partitions` may increase."""
    conf = spark.conf
    return int(
        conf.get(_INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )


def ensure_min_shuffle_partitions(spark: SparkSession, wanted: int) -> None:
    """Ensure that shuffles start with at least `wanted` partitions."""
    if wanted > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, wanted)


def scale_scan_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the scan partition count with `stored_bytes` to keep task size bounded.

    A task buffers the rows it reads to aggregate them or sort them for a shuffle, and Spark lets it
    read up to 128 MB of Parquet. Lowering that limit would also split every directory of small files
    into tiny tasks, so this sets a minimum partition count instead. A higher count is preserved.
    """
    min_partitions = stored_bytes // _STORED_BYTES_PER_SCAN
    default_parallelism = spark.sparkContext.defaultParallelism
    if min_partitions > int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None) or default_parallelism
    ):
        spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, min_partitions)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wattledger-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with the named SQL aggregates, computed in the same pass."""
    observation = Observation()
    aggregates = exprs(*(f"{sql} AS {name}" for name, sql in metrics.items()))
    return checkpoint(df.observe(observation, *aggregates)), observation.get


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _use_adaptive_broadcast_only(spark: SparkSession) -> None:
    """Apply the session's broadcast threshold to runtime statistics only, never to estimates.

    Spark's size estimates ignore the growth from parsing and exploding documents, and can be
    hundreds of times too low. A join side that exceeds the threshold at runtime is shuffled instead.
    """
    threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    if spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, None) is None:
        spark.conf.set(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, threshold)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")

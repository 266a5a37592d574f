"""Per-job Spark sessions that isolate each job's settings and listeners."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.functions.tasks import SHUFFLE_PARTITIONS
from millrace.options import Options, format_option_value
from millrace.storage import Storage, is_local_mode

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

MIN_CLUSTER_PARTITIONS = 200
MAX_PARTITIONS = 50_000
INPUT_BYTES_PER_PARTITION = 128 * 2**20

# Supports state larger than memory. Changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE: f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# Opt-in per job: faster, but all state must fit in executor heap memory.
IN_MEMORY_STATE_SETTINGS = {
    STATE_STORE: f"{_STREAMING_CLASSES}.state.HDFSBackedStateStoreProvider"
}

# In batch joins, split skewed partitions larger than twice the median size, even if this adds a
# shuffle downstream.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}

# Avoid a sort when a task writes to only a few partition directories by keeping a file open in each.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

# Spark's 4 MB default is also the minimum split size, which can put millions of rows on one core.
FILE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512KB"}

# Local renames are atomic, and Hadoop already checksums local files. Spark's default mechanism for
# both guarantees spawns several processes per checkpoint file on a local disk.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
    # Listing local directories on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
}


def default_partitions(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return a shuffle partition count that uses all cores and scales with input size, if known."""
    cores = spark.sparkContext.defaultParallelism
    min_partitions = (
        cores if is_local_mode(spark) else max(MIN_CLUSTER_PARTITIONS, 2 * cores)
    )
    return max(
        min_partitions, min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    )


def _default_settings(spark: SparkSession, checkpoint: str | None) -> dict[str, object]:
    """Return the default settings, which apply unless the job or caller's session overrides them."""
    defaults = (
        ROCKSDB_STATE_SETTINGS
        | SKEW_JOIN_SETTINGS
        | FILE_SPLIT_SETTINGS
        | CONCURRENT_WRITER_SETTINGS
    )
    defaults[SHUFFLE_PARTITIONS] = default_partitions(spark)
    if checkpoint and is_local_mode(spark) and Storage(spark).is_local(checkpoint):
        defaults |= LOCAL_CHECKPOINT_SETTINGS
    return defaults


def create_job_session(
    spark: SparkSession, settings: Options, checkpoint: str | None = None
) -> SparkSession:
    """Clone the session, including its functions, views and listeners, and apply job settings."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, format_option_value(value))
    for name, value in _default_settings(session, checkpoint).items():
        if session.conf.get(name, None) is None:
            session.conf.set(name, format_option_value(value))

    # Listeners declared in the Spark configuration are already registered on the clone.
    parent_streams = spark._jsparkSession.streams()
    cloned_streams = session._jsparkSession.streams()
    registered_classes = {
        listener.getClass().getName() for listener in cloned_streams.listListeners()
    }
    for listener in parent_streams.listListeners():
        if listener.getClass().getName() not in registered_classes:
            cloned_streams.addListener(listener)
    return session

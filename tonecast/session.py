"""Session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (runtime
# partition coalescing, skew splitting, broadcast conversion from measured sizes).
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    # Stream state (post ids seen, open windows) lives in RocksDB off the JVM heap, so it can
    # outgrow executor memory; changelog checkpointing uploads only the changes per batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def scale_conf(input_bytes: int, partition_bytes: int = 128 * 1024 ** 2) -> dict[str, str]:
    """Shuffle and scan sizing for an expected input size.

    The initial shuffle partition count gives about ``partition_bytes`` of input per task, so a
    partition fits in executor memory with room for sorting; adaptive execution then coalesces
    small partitions and splits skewed ones at run time, so over-estimating is cheap."""
    partitions = max(8, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tonecast",
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect; ``input_bytes`` sizes the
    shuffles for the expected input (see ``scale_conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = scale_conf(input_bytes) if input_bytes else {}
    for key, value in {**CORE_CONF, **sizing, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_core_conf(spark)
    return spark


def apply_core_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    for key, value in CORE_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stores, checkpoints and materialised intermediates.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may run without one; it
    then gets a fresh folder of its own, which is also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    # spark.checkpoint.dir cannot change on a running session; the context's checkpoint
    # folder can, and later calls read it back.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonecast-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/tonecast/{name}/{uuid.uuid4().hex}"


def store_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """Where a job keeps its store: under ``root``, which a later run continues, or in a new folder
    for this run alone."""
    return f"{root.rstrip('/')}/{name}" if root else run_folder(spark, name)

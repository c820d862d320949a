"""Session settings and the shared work folder.

Jobs that write intermediate tables (streams, format copies, compaction) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage (HDFS, object store) on a cluster. Only a ``local[...]`` session
without one gets a fresh folder of its own, which is the situation of tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Stream state lives in RocksDB (off the JVM heap, spilled to local disk, checkpointed
# incrementally): sliding windows keep one state row per window and key, which outgrows
# an in-heap state store long before it outgrows a disk.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Partition settings for reading ``input_bytes`` on ``total_cores`` executor cores.

    Scans split files into ``partition_bytes`` pieces; shuffles start with enough
    partitions that each holds about ``partition_bytes`` of the input (at least three
    waves of tasks), and adaptive execution coalesces the small ones and splits skewed
    ones at run time. At 100 TB and 256 MB this is about 400,000 shuffle partitions.
    """
    waves = 3 * max(1, total_cores)
    shuffle = max(waves, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(partition_bytes // 8),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "emberflow",
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every time in the data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A local session without one gets a new folder under the system temp directory;
    a cluster session without one is an error, because a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is unset; point it at shared storage")
        root = tempfile.mkdtemp(prefix="emberflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job run."""
    return f"{checkpoint_root(spark)}/emberflow/{name}-{uuid.uuid4().hex[:12]}"

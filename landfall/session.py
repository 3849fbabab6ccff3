"""Session helpers: UTC time, the shared work folder and the state store.

Every job writes checkpoints and outputs under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a job can
be restarted on other machines. Only a session on one machine may leave it
unset; a fresh local folder is then made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MOUNTED_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def use_utc(spark: SparkSession) -> None:
    """Read and print timestamps in UTC, so windows and stamps agree everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; made locally only if unset."""
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="landfall-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job: its checkpoint and outputs live below."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Shuffle (and state) partitions for queries that start inside the block.

    A stateful query pins this number in its checkpoint when it first runs, for
    the life of the checkpoint. By default it is the session's value; put a job
    inside ``with state_partitions(spark, n)`` to choose another for it. The
    session's value is restored when the block ends.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    wanted = partitions or int(before)
    spark.conf.set(key, str(wanted))
    try:
        yield wanted
    finally:
        spark.conf.set(key, before)


@contextmanager
def shared_listing(spark: SparkSession):
    """List the new files of a batch in a few tasks per core, for queries that run inside the block.

    Spark would start a task for each file, up to 10,000, which takes longer than
    reading small files. The session's value is restored when the block ends.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def quick_checkpoints(spark: SparkSession, folder: str):
    """Write checkpoints in a mounted folder by plain renames, for queries that run inside the block.

    Spark's default starts several processes for each small file there if Hadoop's native
    library is missing, which takes longer than reading a small batch. Other file
    systems keep the default, and a session that chose a file manager keeps its own.
    """
    key = "spark.sql.streaming.checkpointFileManagerClass"
    ours = spark.conf.get(key, None) is None and qualified(spark, folder).startswith("file:")
    if ours:
        spark.conf.set(key, MOUNTED_CHECKPOINTS)
    try:
        yield
    finally:
        if ours:
            spark.conf.unset(key)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, so that executors mean the same place."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def local_path(path: str) -> str:
    """The local form of a ``file:`` URI, for code that opens files directly."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Keep the state of queries started inside the block in RocksDB, off the JVM heap.

    The provider is pinned in each query's checkpoint when it first runs, so the
    session's own setting is restored when the block ends.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)

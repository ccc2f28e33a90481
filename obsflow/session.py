"""Session settings and the shared work folder.

Jobs that must write intermediate files (containers, text sinks, landing folders) put them
under a fresh sub-folder of the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  The setting is read from the session; only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings suited to large inputs: adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming jobs that drop replayed lines keep one state entry per line ever seen; a
    # disk-backed state store keeps that state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``: about one partition
    per ``target_bytes``, so no partition outgrows executor memory; adaptive execution then
    coalesces the small ones."""
    return max(8, -(-input_bytes // target_bytes))


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Set the number of shuffle partitions by the size of the files under ``path``, unless the
    session was configured with a number."""
    if not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions_for(files.getContentSummary(folder).getLength()))


def build_session(app_name: str = "obsflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings, overridable by keyword
    (``spark__sql__shuffle__partitions="400"`` sets ``spark.sql.shuffle.partitions``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which is then
    recorded as the session's checkpoint folder.  On a cluster the setting is required,
    because a machine-local folder is not visible to the other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="obsflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; returns the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root; nothing is created yet."""
    root = checkpoint_root(spark)
    return join_path(root, "obsflow-work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared root and read it back, so that steps which use it more
    than once, or after an executor is lost, do not compute it again."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``file:`` or ``hdfs://`` intact."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str:
    """The POSIX path of a ``file:`` URI or plain path, for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


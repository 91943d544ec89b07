"""Reading and writing stored tables.

Every job writes its tables as Parquet under a *store* folder. When the caller
names no store, jobs use a folder below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is the shared, fault-tolerant
location the operators agree on. Nothing is written to machine-local
temporary space.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "seed_lines",
    "community_meta",
    "wiki_pages",
    "dump_lines",
    "user_ids",
    "community_ids",
)


# Part of every store's name. Raise it when a job's results change, so that
# tables written by older code are not read as current ones.
STORE_VERSION = 5


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str | None = None) -> DataFrame:
    """Read a stored table written by :func:`write_table`."""
    path = location if name is None else f"{location.rstrip('/')}/{name}"
    return spark.read.parquet(path)


def write_table(
    df: DataFrame,
    location: str,
    name: str | None = None,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    compression: str | None = None,
) -> str:
    """Write ``df`` as Parquet and return its path.

    The write goes through Spark's commit protocol, so a failed job leaves no
    partial table behind and a completed one carries a ``_SUCCESS`` marker.
    ``compression`` names another codec than the session's.
    """
    path = location if name is None else f"{location.rstrip('/')}/{name}"
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row (the graph tool's import format)."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none when it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully written (has ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    ``spark.checkpoint.dir`` is read first; otherwise the folder given to
    ``SparkContext.setCheckpointDir`` (Spark adds a per-context subfolder,
    which is dropped so that reruns find earlier work). When neither is
    set, the warehouse folder is used (never machine-local temporary space,
    which would not survive the loss of an executor).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        # No checkpoint folder named: fall back to the warehouse location,
        # which a cluster keeps on shared storage as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_mentiongraph_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def input_fingerprint(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """Short digest of the names, sizes and modification times of the inputs' files.

    Jobs key their store folder by it, so reruns over the same inputs resume
    or reuse finished work, and changed inputs never see stale tables.
    """
    h = hashlib.sha1()
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        fs, hpath = _fs_path(spark, path)
        h.update(path.encode())
        if fs.exists(hpath):
            files, found = fs.listFiles(hpath, True), []
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def default_store(
    spark: SparkSession, folder: str, job: str, names: tuple[str, ...], **params
) -> str:
    """Store folder for ``job`` over the inputs in ``folder``."""
    key = f"v{STORE_VERSION}-{input_fingerprint(spark, folder, names)}"
    if params:
        key += "-" + "-".join(f"{k}{v}" for k, v in sorted(params.items()))
    return os.path.join(checkpoint_root(spark), "mentiongraph", job, key)


class IterationStore:
    """Per-round state of an iterative job, written to the checkpoint folder.

    Each :meth:`save` writes a new Parquet table and reads it back, so every
    round starts from stored files: the plan stays one scan deep, statistics
    come from the files, and a lost executor costs at most one round.
    """

    def __init__(self, spark: SparkSession, job: str):
        import uuid

        self.spark = spark
        self.root = os.path.join(checkpoint_root(spark), "mentiongraph", "iterations", job, uuid.uuid4().hex)
        self.n = 0

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        self.n += 1
        return read_table(self.spark, write_table(df, self.root, name or f"step_{self.n:05d}"))


class GraphStore(IterationStore):
    """State with a row for each node or edge of a graph, joined in every round.

    A broadcast gathers its table on the driver. Over many rounds that adds up,
    so tables of more than ``SMALL_BYTES`` on disk are joined by a shuffle.
    """

    SMALL_BYTES = 64 << 10

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        name = name or f"step_{self.n + 1:05d}"
        saved = super().save(df, name)
        fs, hpath = _fs_path(self.spark, f"{self.root}/{name}")
        return saved.hint("merge") if fs.getContentSummary(hpath).getLength() > self.SMALL_BYTES else saved

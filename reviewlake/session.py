"""Session-level helpers: shared scratch folders, input guards and bounded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session names in ``spark.checkpoint.dir``.

    The setting points at storage that every executor can reach, so intermediate tables and
    stream progress written below it survive the loss of an executor. A session without it is
    refused: a folder on one machine would not be seen by the others.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        raise ValueError(f"Set {_CHECKPOINT_KEY} to a folder on storage shared by all executors.")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/reviewlake/{purpose}-{uuid.uuid4().hex[:12]}"


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows; otherwise return it unchanged.

    ``isEmpty`` stops at the first row, so the check costs one small job.
    """
    if df.isEmpty():
        raise ValueError(f"No rows found in {what}.")
    return df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unmarked and Spark keeps a shuffle join, which
    adaptive execution may still turn into a broadcast once it has measured the real size.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Names and sizes of the plain files directly inside ``folder``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [
        (status.getPath().getName(), int(status.getLen()))
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    ]


def holds_parquet(spark: SparkSession, folder: str) -> bool:
    """Whether a Parquet file lies directly inside ``folder``; the listing ends at the first one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hadoop_path, False)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another path on the same file system; readers see all of it or nothing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path(target).getParent())
    if not fs.rename(hadoop_path(source), hadoop_path(target)):
        raise OSError(f"Cannot move {source} to {target}.")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    The result's lineage starts at the stored files, so later jobs neither recompute ``df`` nor
    lose it with an executor. Meant for small intermediate tables that several steps read.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging table); never call it on given paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)

"""Stored tables: locating tables in a folder, format detection and the gold table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import holds_parquet, path_exists

DELTA_LOG = "_delta_log"

# Backfilled reviews lie in this folder below silver. A stream keeps a list of its own files, and
# Spark would not read others that lie beside them. Each load has a folder of its own in there.
BACKFILLED = "backfilled"

# In a load's folder: the names of the review files it holds. Readers skip names that start with "_".
LOADED_FILES = "_files"

# Default cap on rows per written gold file.
GOLD_ROWS_PER_FILE = 200_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_delta_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder holding a Delta transaction log."""
    return path_exists(spark, f"{path.rstrip('/')}/{DELTA_LOG}")


def read_review_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored review table, as Delta when it has a transaction log, else as Parquet.

    Reading a Delta folder as plain Parquet would also return files the log has removed, so the
    format is decided by looking for the log rather than by trying one reader after another; a
    failing read is raised, never replaced by the other format.
    """
    if is_delta_table(spark, path):
        return spark.read.format("delta").load(path)
    backfilled = f"{path.rstrip('/')}/{BACKFILLED}"
    if not path_exists(spark, backfilled):
        return spark.read.parquet(path)
    rows = spark.read.option("recursiveFileLookup", "true").parquet(backfilled)
    return spark.read.parquet(path).unionByName(rows) if holds_parquet(spark, path) else rows


def write_capped_parquet(
    df: DataFrame,
    path: str,
    rows_per_file: int = GOLD_ROWS_PER_FILE,
    partitions: int | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, no file holding more than ``rows_per_file`` rows.

    ``partitions`` optionally sets the number of write tasks (a round-robin shuffle); by default
    the DataFrame's own partitioning is kept, which avoids a shuffle before the write.
    """
    out = df.repartition(partitions) if partitions else df
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", int(rows_per_file))
        .parquet(path)
    )


def stream_path(tables_dir: str, name: str) -> str:
    """A path pattern a file stream can follow for table ``name``.

    A stream source needs a folder or a pattern; the trailing wildcard matches the table whether
    it is stored as one Parquet file or as a folder of part files.
    """
    return f"{table_path(tables_dir, name)}*"

"""Table sinks on shared storage: whole replacement, per-day replacement, idempotent appends.

* :func:`replace_table` swaps the whole content of a table once the new rows are
  complete. A failed write leaves the last good rows, and a plain read of the folder
  finds the current rows only.
* :func:`replace_days` overwrites only the day partitions present in the new rows
  (dynamic partition overwrite), which makes daily reruns and backfills idempotent.
* :func:`append_new` appends only rows whose key is not stored yet (a left anti join),
  so replays and reruns add nothing. It assumes one writer per table at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


DAY_PARTITION = "day"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def replace_table(df: DataFrame, root: str) -> None:
    """Make the rows of ``df`` the whole content of the table at ``root``.

    The new rows are written beside the table and take its place when all files are complete, so
    a failed write leaves the former rows. Any reader of the folder finds the columns of ``df``
    and nothing else. The rows that were replaced stay in a folder next to it (``_<name>.spare``),
    which the next run writes over. Folders are renamed, so readers may briefly find no table,
    never a part of one. One writer at a time.
    """
    parent, name = root.rstrip("/").rsplit("/", 1)
    spare, moved = f"{parent}/_{name}.spare", f"{parent}/_{name}.moved"
    folders = _Folders(df.sparkSession, root)
    if folders.exists(moved):  # a run ended between its renames; its rows are complete
        _swap(folders, root, spare, moved)
    df.write.mode("overwrite").parquet(spare)
    if folders.exists(root):
        folders.rename(root, moved)
    _swap(folders, root, spare, moved)


def _swap(folders: _Folders, root: str, spare: str, moved: str) -> None:
    """Put the spare table in place of the one that was moved away, and keep that as the spare."""
    if not folders.exists(root):
        folders.rename(spare, root)
    if folders.exists(moved):
        folders.rename(moved, spare)


class _Folders:
    """Looks up and renames folders in the store that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def rename(self, old: str, new: str) -> None:
        if not self._store.rename(self._path(old), self._path(new)):
            raise OSError(f"cannot rename {old} to {new}")


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the table at ``root`` (empty if none was written yet)."""
    return read_or_empty(spark, root, schema).select(*schema.fieldNames())


def replace_days(df: DataFrame, root: str, day_column: str, days=None) -> None:
    """Overwrite the day partitions of ``root`` that ``df`` has rows for; keep the others.

    With ``days`` (dates), those days are replaced even when ``df`` has no rows for
    them: they are left holding no rows. ``df`` is then materialized in the shared
    checkpoint folder first, so pass it only for small per-day results.
    """
    staged = df.withColumn(DAY_PARTITION, F.to_date(day_column).cast("string"))
    present = None
    if days is not None:
        staged = staged.checkpoint(eager=True)
        present = {r[0] for r in staged.select(DAY_PARTITION).distinct().collect()}
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_PARTITION)
        .parquet(root)
    )
    if days is None:
        return
    empty = df.sparkSession.createDataFrame([], df.schema)
    for d in sorted({d.isoformat() for d in days} - present):
        empty.write.mode("overwrite").parquet(f"{root}/{DAY_PARTITION}={d}")


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(DAY_PARTITION, T.StringType())])
    return read_or_empty(spark, root, full).drop(DAY_PARTITION)


def append_new(df: DataFrame, root: str, keys: tuple[str, ...], schema: T.StructType) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in the table yet.

    Within ``df`` a key keeps one row; callers that care which one pass ``df`` already
    reduced to one row per key. The stored keys are read by the append job itself;
    files it writes stay hidden until the job commits, so the read sees the table as
    it was before.
    """
    stored = read_or_empty(df.sparkSession, root, schema).select(*keys)
    fresh = df.select(*schema.fieldNames()).dropDuplicates(list(keys)).join(stored, list(keys), "left_anti")
    fresh.write.mode("append").parquet(root)

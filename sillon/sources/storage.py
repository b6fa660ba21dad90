"""Files and intermediate tables on storage that every executor can reach.

All access goes through Hadoop's file system layer, so ``hdfs://``, ``s3a://``,
``viewfs://`` and plain paths behave alike.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from sillon.session import checkpoint_dir


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as that system names it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return bool(fs.exists(where))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder, sorted; empty when the folder is absent."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(where))


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Name, length and modification time of every file under ``path``; None when it is absent."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return None
    files, found = fs.listFiles(where, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return "|".join(sorted(found))


def date_in_order(spark: SparkSession, folders: list[str]) -> None:
    """Let the files of each folder look a second older than those of the next one.

    File streams read the oldest files first. Object stores that cannot set a
    file's time leave it as it is.
    """
    start = int(time.time()) - len(folders)
    for i, folder in enumerate(folders):
        fs, where = _located(spark, folder)
        for status in fs.listStatus(where):
            fs.setTimes(status.getPath(), 1000 * (start + i), -1)


class Versions:
    """Successive versions of a set of tables, or of a saved model, below one folder.

    A writer takes a ``new`` folder, fills it and marks it ``complete``; readers
    use the ``current`` one, the newest complete version. What a stopped run
    leaves behind is never read, and earlier versions stay in place for results
    that still read them (the owner of the storage decides how long).
    """

    PREFIX, MARK = "v=", "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _complete_names(self) -> list[str]:
        return [n for n in child_names(self.spark, self.folder)
                if n.startswith(self.PREFIX) and exists(self.spark, f"{self.folder}/{n}/{self.MARK}")]

    def new(self) -> str:
        done = self._complete_names()
        number = int(done[-1][len(self.PREFIX):].split("-")[0]) + 1 if done else 1
        return f"{self.folder}/{self.PREFIX}{number:08d}-{uuid.uuid4().hex[:12]}"

    def complete(self, path: str) -> str:
        fs, mark = _located(self.spark, f"{path}/{self.MARK}")
        fs.create(mark, False).close()
        return path

    def current(self) -> str | None:
        done = self._complete_names()
        return f"{self.folder}/{done[-1]}" if done else None


class WorkTables:
    """Intermediate tables of one run, written below the cluster's shared checkpoint folder.

    A written table cuts the lineage of what follows and survives lost
    executors. ``drop`` removes a table that this object wrote; tables still
    needed by a lazy result stay, as reliable checkpoints do.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        if name in self._written:
            raise ValueError(f"work table {name} was written before")
        self._written[name] = f"{self.root}/{name}"
        return self._written[name]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read from there."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            fs, where = _located(self.spark, self._written.pop(name))
            fs.delete(where, True)

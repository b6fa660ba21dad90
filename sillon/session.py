"""Session helpers: the shared workspace folder and a fixed run timestamp."""

from __future__ import annotations

import datetime as _dt
import os
import sys

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.sillon.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The SparkContext's checkpoint directory is set from that setting when it
    is not yet set. Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(conf)
    return conf


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and models this library writes.

    ``spark.sillon.workspace`` when set, otherwise a ``sillon`` folder under
    the shared checkpoint folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = os.path.join(local_path(base).rstrip("/"), "sillon")
    return os.path.join(root, *parts)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def run_timestamp(value: _dt.datetime | str | None = None) -> _dt.datetime:
    """The timestamp stamped on rows of one run; now (UTC, whole seconds) by default."""
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return value


_SHIPPED = False


def ship_python_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions and classes of the package are pickled by value into the tasks
    that need them (grouped and batched pandas UDFs), so executors only need
    PySpark, NumPy and pandas.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["sillon"])
    _SHIPPED = True

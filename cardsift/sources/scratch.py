"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
import threading
from posixpath import normpath
from typing import Self
from urllib.parse import urlsplit
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cardsift.errors import ConfigError
from cardsift.sources import files

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
# Per-session stack of previous _SHUFFLE_CLEANUP_CONF values, one per open workspace. Threads may exit in any order.
_saved_conf_values: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or normpath(urlsplit(configured_dir).path or "/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ConfigError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    """Create a local temporary directory that is removed when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cardsift-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that several jobs can read it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that readers of wide rows benefit from column pruning."""
    return _write_and_read_parquet(df, new_scratch_path(df.sparkSession, "rows"))


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager that stores the intermediate tables of a multi-step job and removes them on exit.

    Within the block, Spark deletes each step's shuffle files as soon as its result is stored, instead of
    waiting for JVM garbage collection. Use ``materialize_as_parquet`` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        with _lock:
            _saved_conf_values.setdefault(self._spark, []).append(
                self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            )
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        with _lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP_CONF, _saved_conf_values[self._spark].pop()
            )
        self.discard(*(df for df, _ in self._tables))

    def store(self, df: DataFrame) -> DataFrame:
        step_dir = new_scratch_path(self._spark, "step")
        files.make_dir(self._spark, step_dir)
        try:
            stored_df = _write_and_read_parquet(df, f"{step_dir}/rows")
        except Exception:
            files.remove_dir_if_owned(self._spark, step_dir)
            raise
        self._tables.append((stored_df, step_dir))
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Remove the given intermediate tables. Later steps must not read them."""
        for stored_df, step_dir in list(self._tables):
            if any(stored_df is df for df in dfs):
                files.remove_dir_if_owned(self._spark, step_dir)
                self._tables.remove((stored_df, step_dir))

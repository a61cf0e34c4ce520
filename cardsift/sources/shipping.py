"""Helpers for distributing files and code to executors."""

import io
import threading
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from cardsift.sources import files
from cardsift.sources.scratch import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` as a file to every executor and return its name for ``SparkFiles.get``."""
    file_name = f"{uuid4().hex}{suffix}"
    spark.sparkContext.addFile(_write_shared_file(spark, file_name, content))
    return file_name


def ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip so executors can import it. If run from an archive, it is assumed to be shipped already."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(
            _write_shared_file(
                spark, f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip", buffer.getvalue()
            )
        )
        _shipped_app_ids.add(sc.applicationId)


def _write_shared_file(spark: SparkSession, file_name: str, content: bytes) -> str:
    path = f"{get_checkpoint_dir(spark)}/{file_name}"
    files.write_bytes(spark, path, content)
    return path

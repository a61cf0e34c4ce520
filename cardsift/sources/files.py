"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import re
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark import RDD
from pyspark.sql import SparkSession

_created_dirs: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        _created_dirs.add(path)


def list_dir(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[index].getPath().getName() for index in range(len(statuses)))
    return sorted(name for name in names if name.startswith(prefix))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with ``prefix``, decompressing it if its extension matches a compression codec."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    write_bytes(spark, path, json.dumps(data, indent=2).encode())


def remove_dir_if_owned(spark: SparkSession, path: str) -> bool:
    """Remove a directory only if ``make_dir`` created it in this process. Return whether it was removed."""
    if path not in _created_dirs:
        return False
    _created_dirs.remove(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.delete(hadoop_path, True)


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Remove the files that ``rdd.checkpoint()`` wrote in this application."""
    if path := rdd.getCheckpointFile():
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the path is in remote storage such as HDFS or S3."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri).replace(" ", "%20"))

"""Versioned outputs with atomic commits.

Each write goes to a new numbered directory, which becomes visible only once its commit marker exists. A job that fails
mid-write leaves the previous version readable, and writes never delete data. A location supports only one writer at a time.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from cardsift.sources import files

VERSION_COLUMN = "stored_version"
_VERSION_DIR_PREFIX = f"{VERSION_COLUMN}="
_COMMIT_MARKER = "_FINISHED.json"


@dataclass(frozen=True)
class Version:
    """A numbered version directory. ``notes`` holds the metadata stored in its commit marker."""

    location: str
    number: int
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return f"{_VERSION_DIR_PREFIX}{self.number}"

    @property
    def folder(self) -> str:
        return f"{self.location}/{self.name}"


# Called after a version is written but before it is committed. It may add metadata, or raise to abort the commit.
BeforePublishHook = Callable[[Version], None]


def list_version_numbers(spark: SparkSession, location: str) -> list[int]:
    """List all version numbers, including uncommitted ones."""
    return [
        int(name.removeprefix(_VERSION_DIR_PREFIX))
        for name in files.list_dir(spark, location, _VERSION_DIR_PREFIX)
    ]


def iter_committed_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield committed versions, newest first."""
    for number in sorted(list_version_numbers(spark, location), reverse=True):
        marker_path = f"{location}/{_VERSION_DIR_PREFIX}{number}/{_COMMIT_MARKER}"
        if files.exists(spark, marker_path):
            yield Version(location, number, files.read_json(spark, marker_path))


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    return next(iter_committed_versions(spark, location), None)


def require_latest_version(spark: SparkSession, location: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = get_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no finished output in {location}")
    return version


def begin_version(spark: SparkSession, location: str) -> Version:
    """Allocate the next version number and create its directory. Uncommitted version directories are never reused."""
    version = Version(
        location, max(list_version_numbers(spark, location), default=0) + 1, {}
    )
    files.make_dir(spark, version.folder)
    return version


def publish_version(spark: SparkSession, version: Version) -> None:
    files.write_json(spark, f"{version.folder}/{_COMMIT_MARKER}", version.notes)


@contextmanager
def new_version(
    spark: SparkSession, location: str, before_publish: BeforePublishHook | None = None
) -> Iterator[Version]:
    """Yield an empty version to write into, and commit it if the block exits without an error."""
    version = begin_version(spark, location)
    yield version
    if before_publish:
        before_publish(version)
    publish_version(spark, version)

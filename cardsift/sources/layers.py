"""Bronze, silver, gold and other tables stored as versioned Parquet directories."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from cardsift.errors import SchemaMismatchError
from cardsift.sources import files
from cardsift.sources.parquet import get_write_options
from cardsift.sources.versions import (
    VERSION_COLUMN,
    BeforePublishHook,
    Version,
    require_latest_version,
    iter_committed_versions,
    get_latest_version,
    new_version,
    list_version_numbers,
)

# A version number and a partition path relative to that version. An empty path refers to the whole version.
VersionPartition = tuple[int, str]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table with atomic writes.

    Each version records the schema and the directories that make up the table, so a write stores only its own
    rows. Job metadata under ``state`` is carried forward until the table is replaced. All write methods return the
    number of rows written, and raise if the directory contains unrelated data that the table would shadow.
    """

    spark: SparkSession
    location: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.location) is not None

    def state(self) -> dict[str, Any]:
        """Return the state saved by jobs, plus ``since``: the version that created or last fully replaced the table."""
        version = get_latest_version(self.spark, self.location)
        return {"since": 0, **version.notes.get("state", {})} if version else {}

    def read(self) -> DataFrame:
        return self.read_with_versions().drop(VERSION_COLUMN)

    def read_last_write(self) -> DataFrame:
        return self.read_after(
            require_latest_version(self.spark, self.location).number - 1
        )

    def read_after(self, version_number: int) -> DataFrame:
        """Return the current rows written by versions after ``version_number``."""
        return (
            self.read_with_versions()
            .filter(col(VERSION_COLUMN) > version_number)
            .drop(VERSION_COLUMN)
        )

    def read_with_versions(self) -> DataFrame:
        """Return the current rows with a ``stored_version`` column identifying the version that wrote each row."""
        version = require_latest_version(self.spark, self.location)
        schema = _get_version_schema(version).add(VERSION_COLUMN, "integer")
        if not version.notes["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [
            self._path(number) + partition
            for number, partition in _decode_folder_ranges(version)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
            .select(*schema.names)
        )

    def append(
        self, rows: DataFrame, before_publish: BeforePublishHook | None = None
    ) -> int:
        """Append rows, creating the table if needed. A schema mismatch raises before anything is written."""
        return self._write(rows, "all", before_publish)

    def replace(
        self, rows: DataFrame, before_publish: BeforePublishHook | None = None
    ) -> int:
        return self._write(rows, "none", before_publish)

    def replace_partitions(self, rows: DataFrame) -> int:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(rows, "other_partitions", None)

    def expire(self) -> list[str]:
        """Remove superseded and uncommitted versions, so that any Parquet reader sees only the current rows.

        Only directories created by this process are removed. Those from earlier runs are returned for their owner to delete.
        """
        if self.state().get("has_replaced_partitions"):
            self.replace(self.read())
        base_version = self.state().get("since")
        active_versions = {
            version.number
            for version in iter_committed_versions(self.spark, self.location)
            if version.number >= base_version
        }
        expired_versions = sorted(
            set(list_version_numbers(self.spark, self.location)) - active_versions
        )
        return [
            path
            for path in map(self._path, expired_versions)
            if not files.remove_dir_if_owned(self.spark, path)
        ]

    def _write(
        self,
        rows: DataFrame,
        keep: Literal["all", "none", "other_partitions"],
        before_publish: BeforePublishHook | None,
    ) -> int:
        if unexpected_entries := [
            name
            for name in files.list_dir(self.spark, self.location)
            if not _is_version_dir_or_hidden(name)
        ]:
            raise FileExistsError(
                f"{self.location} holds data that is not part of a layer, such as {unexpected_entries[0]}"
            )
        previous_version = (
            None if keep == "none" else get_latest_version(self.spark, self.location)
        )
        retained_dirs, state = [], {}
        if previous_version:
            rows, retained_dirs, state = (
                self._conform(rows, previous_version),
                list(_decode_folder_ranges(previous_version)),
                self.state(),
            )
        observation = Observation()
        with new_version(self.spark, self.location, before_publish) as version:
            observed_df = rows.observe(observation, count("*").alias("rows"))
            writer = observed_df.write.options(**get_write_options(rows))
            writer.mode("append").partitionBy(*self.partition_by).parquet(
                version.folder
            )
            row_count = observation.get["rows"]
            added_dirs = [(version.number, "")] if row_count else []
            if keep == "other_partitions":
                retained_dirs, added_dirs = self._leaves(retained_dirs), self._leaves(
                    added_dirs
                )
                replaced_partitions = {partition for _, partition in added_dirs} & {
                    partition for _, partition in retained_dirs
                }
                if replaced_partitions:
                    retained_dirs = [
                        (number, partition)
                        for number, partition in retained_dirs
                        if partition not in replaced_partitions
                    ]
                    state["has_replaced_partitions"] = True
            version.notes.update(
                schema=rows.schema.jsonValue(),
                partition_by=list(self.partition_by),
                folders=_encode_folder_ranges([*retained_dirs, *added_dirs]),
                rows_written=row_count,
                state={"since": version.number, **state},
            )
        return row_count

    def _conform(self, rows: DataFrame, version: Version) -> DataFrame:
        """Validate column names, types and partitioning, then reorder the columns to match the stored schema."""
        if version.notes["partition_by"] != list(self.partition_by):
            raise SchemaMismatchError(
                f"{self.location} is partitioned by {version.notes['partition_by']}"
            )
        return conform_to_schema(rows, _get_version_schema(version), self.location)

    def _path(self, version_number: int) -> str:
        return Version(self.location, version_number, {}).folder

    def _leaves(self, dirs: Iterable[VersionPartition]) -> list[VersionPartition]:
        """Expand whole-version entries into their leaf partitions, leaving other entries unchanged."""
        return [
            (number, leaf)
            for number, path in dirs
            for leaf in ([path] if path else self._partitions(number))
        ]

    def _partitions(self, version_number: int) -> list[str]:
        """List a version's leaf partition paths, relative to the version directory."""
        paths = [""]
        for column in self.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_dir(
                    self.spark, self._path(version_number) + path, f"{column}="
                )
            ]
        return paths


def conform_to_schema(rows: DataFrame, schema: StructType, location: str) -> DataFrame:
    """Validate column names and types, then reorder the columns to match the schema of the table at ``location``."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(rows.dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"{location}: the batch lacks {sorted(expected - actual)} and adds {sorted(actual - expected)}"
        )
    return rows.select(*schema.names)


def _encode_folder_ranges(dirs: Iterable[VersionPartition]) -> list[list]:
    """Encode consecutive versions as ``[first name, partition, last number]``, so appends do not grow the metadata."""
    ranges = []
    for number, partition in dirs:
        if ranges and ranges[-1][1:] == [partition, number - 1]:
            ranges[-1][2] = number
        else:
            ranges.append([f"{VERSION_COLUMN}={number}", partition, number])
    return ranges


def _decode_folder_ranges(version: Version) -> Iterator[VersionPartition]:
    """Expand encoded ranges into (version number, partition) pairs. A range without an end is a single version."""
    for name, partition, *end in version.notes["folders"]:
        start = int(name.removeprefix(f"{VERSION_COLUMN}="))
        yield from (
            (number, partition) for number in range(start, max([start, *end]) + 1)
        )


def _is_version_dir_or_hidden(name: str) -> bool:
    return name.startswith((f"{VERSION_COLUMN}=", "_", "."))


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def read_layer(spark: SparkSession, location: str) -> DataFrame:
    """Read a versioned table, falling back to a plain Parquet directory and then to a catalog table of that name."""
    if list_version_numbers(spark, location):
        return VersionedTable(spark, location).read()
    return (
        spark.read.parquet(location)
        if files.exists(spark, location)
        else spark.table(location)
    )

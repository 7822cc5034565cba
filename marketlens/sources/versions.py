"""Atomic writes using versioned output folders.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job loses
data, readers can see a partial table, and a mistyped path is wiped. Here each write goes to a new
subfolder and is committed by a numbered marker file alongside it that points to it. Output from
earlier runs is never deleted, so a folder that mixes versions with other data is an error.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import filesystem
from marketlens.sources.scratch import observe_metrics

_VERSION_DIGITS = 10
_MARKER_PATTERN = re.compile(rf"_v[0-9]{{{_VERSION_DIGITS}}}")
_ATTEMPT_PATTERN = re.compile(rf"v[0-9]{{{_VERSION_DIGITS}}}-[0-9a-f]+")


class VersionedFolder:
    """A folder of numbered versions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[int, list[filesystem.OwnedPath]] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        markers = filesystem.list_child_names(
            self.spark, self.path, "_v" + "[0-9]" * _VERSION_DIGITS
        )
        return [int(marker[-_VERSION_DIGITS:]) for marker in markers]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._marker(version))

    def path_of(self, version: int) -> str:
        return f"{self.path}/{filesystem.read_text(self.spark, self._marker(version))}"

    def paths(self) -> list[str]:
        """Return the paths of all committed versions, for tables that append one per batch.

        Needs a single listing. A marker is read only if a failed attempt left an extra subfolder.
        """
        names = filesystem.list_child_names(self.spark, self.path)
        attempts = defaultdict(list)
        for name in filter(_ATTEMPT_PATTERN.fullmatch, names):
            attempts[int(name[1 : _VERSION_DIGITS + 1])].append(f"{self.path}/{name}")
        versions = (
            int(marker[-_VERSION_DIGITS:])
            for marker in filter(_MARKER_PATTERN.fullmatch, names)
        )
        return [
            attempts[v][0] if len(attempts[v]) == 1 else self.path_of(v)
            for v in versions
        ]

    def refuse_other_data(self) -> None:
        """Raise if the folder contains unversioned data, which readers would silently ignore."""
        names = filesystem.list_child_names(self.spark, self.path, "[^_.]*")
        if unversioned := [
            name for name in names if not _ATTEMPT_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unversioned[0]}, which is no version of it and would be ignored; "
                "move such files away or choose another folder"
            )

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new path to write to, and commit it as a version if the block succeeds."""
        if version is None:
            self.refuse_other_data()
            version = self.next_number()
        folder = filesystem.make_unique_path(
            self.spark, self.path, _format_version(version)
        )
        yield folder.path
        marker = filesystem.create_text_file(
            self.spark, self._marker(version), folder.name
        )
        self._written[version] = [marker, folder]

    def retire(self, keep: Container[int | None]) -> None:
        """Delete the versions written by this instance, except those in `keep`."""
        for version in [version for version in self._written if version not in keep]:
            for owned_path in self._written.pop(version):
                owned_path.remove()

    def _marker(self, version: int) -> str:
        return f"{self.path}/_{_format_version(version)}"


def _format_version(version: int) -> str:
    return f"v{version:0{_VERSION_DIGITS}d}"


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version, or `path` itself if it has no versions."""
    folder = VersionedFolder(spark, path)
    if not (versions := folder.numbers()):
        return path
    folder.refuse_other_data()
    return folder.path_of(versions[-1])


class WriteResult(NamedTuple):
    """A table read back from its output files, and its row count."""

    table: DataFrame
    rows: int


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options
) -> WriteResult:
    """Write `df` to a path that does not exist yet, counting rows during the write."""
    observed_df, observation = observe_metrics(df, rows=F.count("*"))
    observed_df.write.format(file_format).options(**options).save(path)
    reader = (
        df.sparkSession.read.schema(df.schema).format(file_format).options(**options)
    )
    return WriteResult(reader.load(path), observation.get["rows"])


def replace_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options
) -> WriteResult:
    """Atomically replace the table at `path` by writing `df` as a new version."""
    with VersionedFolder(df.sparkSession, path).new_version() as version_path:
        return write_table(df, version_path, file_format, **options)

"""File helpers that work on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def list_child_names(
    spark: SparkSession, parent_dir: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names in a folder that match a glob, or [] if the folder is missing."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(parent_dir)}/{pattern}")
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    paths = _java_array_to_strings(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(path.rpartition("/")[2] for path in paths)


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file URLs, including empty files that Spark's readers skip."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding several Py4J calls per element."""
    joined = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        java_array
    ).mkString("\0")
    return joined.split("\0") if joined else []


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedPath:
    """A file or folder created by this run. Only these paths are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._system, self._location = _get_fs_and_path(spark, path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def make_unique_path(spark: SparkSession, parent_dir: str, prefix: str) -> OwnedPath:
    """Return a path with a UUID suffix, so anything written there belongs to this run."""
    return OwnedPath(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


def create_text_file(spark: SparkSession, path: str, text: str) -> OwnedPath:
    """Atomically create a small UTF-8 file. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
    return OwnedPath(spark, path)


def read_or_create_text_file(spark: SparkSession, path: str, default_text: str) -> str:
    """Read a small UTF-8 file, first creating it with `default_text` if it does not exist."""
    if not exists(spark, path):
        create_text_file(spark, path, default_text)
    return read_text(spark, path)

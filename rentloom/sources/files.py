"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports input files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` result to a PyArrow file system and path for Python tasks."""
    if urlsplit(path).scheme == "file":
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def count_row_groups(spark: SparkSession, path: str) -> int | None:
    """Return a Parquet file's row group count (its maximum parallelism), or None if not a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def create_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file. If it already exists, leave it unchanged and return False."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, unique_name(f"{path}.pending"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    return False


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory the caller has just written under a :func:`unique_name`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

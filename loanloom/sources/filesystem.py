"""File utilities for any file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (_resolve_hadoop_path(spark, p) for p in (path, other))
    )
    return first.equals(second)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _fetch_string_array(spark, paths))


def get_input_files(df: DataFrame) -> list[str]:
    """Return the URL-encoded URIs of a DataFrame's input files."""
    return _fetch_string_array(df.sparkSession, df._jdf.inputFiles())


def _fetch_string_array(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in bulk, avoiding one JVM round trip per element."""
    joined = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(java_array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def write_listing(spark: SparkSession, folder: str, path: str, separator: str) -> None:
    """Write the qualified paths of a folder's entries to a text file, without fetching them from the JVM."""
    jvm = spark._jvm
    (source_fs, source_path), (target_fs, target_path) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, path)
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        source_fs.listStatus(source_path)
    )
    entries = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
        jvm.scala.collection.mutable.ArraySeq.make(paths)
    )
    with closing(target_fs.create(target_path, False)) as stream:
        jvm.org.apache.commons.io.IOUtils.writeLines(
            entries, separator, stream, "UTF-8"
        )


def parquet_columns(spark: SparkSession, file: str) -> list[str]:
    """Return the column names in a Parquet file's footer, or an empty list for a zero-byte file."""
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        _resolve_hadoop_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    if not input_file.getLength():
        return []
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return re.findall(
            r"^  \w+ \S+ (\w+)",
            reader.getFileMetaData().getSchema().toString(),
            re.MULTILINE,
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as required by :func:`resolve_arrow_path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its qualified path (see :func:`qualify_path`)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent``, and delete only that folder on exit."""
    path = f"{parent.rstrip('/')}/passing-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path for use in tasks, which have no JVM access."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def opens_in_tasks(qualified_path: str) -> bool:
    """Return whether :func:`resolve_arrow_path` supports the path's URI scheme."""
    return qualified_path.partition(":")[0] in _ARROW_SCHEMES


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)

"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def encode_folder_name(name: str) -> str:
    """Encode a string as a directory name that is unique even on case-insensitive file systems."""
    return (
        re.sub(r"\A_|[^a-z0-9_]", lambda match: f"-{ord(match.group()):x}-", name)
        or "-"
    )


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes several Py4J round trips each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [child.rpartition("/")[2] for child in joined_paths.split("\0") if child]


def list_partition_numbers(spark: SparkSession, path: str, label: str) -> list[int]:
    """Return the values N of the ``<label>=N`` partition directories under ``path``, in ascending order."""
    name_parts = (name.partition("=") for name in list_children(spark, path))
    return sorted(int(number) for prefix, _, number in name_parts if prefix == label)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit ``draft`` by atomically renaming it to ``path``. Never overwrites an existing path."""
    file_system, hadoop_path = locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists already; is another job writing to the same table?"
        )
    if not file_system.rename(locate(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")

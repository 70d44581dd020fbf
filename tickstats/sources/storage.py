"""Files and folders of any store that Spark can write to, through Hadoop's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, name: str) -> bool:
    fs, path = _path(spark, name)
    return fs.exists(path)


def remove(spark: SparkSession, name: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    fs, path = _path(spark, name)
    fs.delete(path, True)


def rename(spark: SparkSession, name: str, to: str) -> None:
    """Give a file or folder that the caller has made itself its final name, in one step where the store can."""
    fs, path = _path(spark, name)
    if not fs.rename(path, _path(spark, to)[1]):
        raise OSError(f"{name} could not be renamed to {to}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    (fs, a), (other, b) = _path(spark, source), _path(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, a, other, b, False, spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, name: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    fs, path = _path(spark, name)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def file_names(spark: SparkSession, name: str) -> list[str]:
    """All files below a folder by their path from there, also those whose names Spark's readers skip."""
    fs, path = _path(spark, name)
    if not fs.exists(path):
        return []
    top = len(fs.makeQualified(path).toString().rstrip("/")) + 1
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        found.append(files.next().getPath().toString()[top:])
    return sorted(found)

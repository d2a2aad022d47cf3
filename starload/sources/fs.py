"""Small file-system helpers over Hadoop's FileSystem, so that paths on HDFS
or object storage work the same as local ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def glob_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding the entries that match ``pattern``
    (one listing call, e.g. ``table/v*/_SUCCESS`` gives committed versions)."""
    fs, hpath = _resolve(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(status.getPath().getParent().getName() for status in found)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the entries matching ``pattern`` (one listing call)."""
    fs, hpath = _resolve(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(status.getPath().toString() for status in found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present (used for markers)."""
    fs, hpath = _resolve(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

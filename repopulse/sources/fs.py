"""Small file-system calls: the driver's through Hadoop's FileSystem, those of tasks through Arrow's."""

from __future__ import annotations

import re

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, directories: bool | None = None) -> list[str]:
    """Names of the entries directly under ``path``; [] when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if directories is None or bool(status.isDirectory()) == directories:
            names.append(status.getPath().getName())
    return sorted(names)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def file_store(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a folder's path or URI and the folder's path in it, for use inside tasks."""
    if re.match(r"file:/+|/", folder):
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder).rstrip("/")
    store, path = arrow_fs.FileSystem.from_uri(folder)
    return store, path.rstrip("/")

"""Small text files that several writers may race for, on any file system Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def open_folder(spark: SparkSession, folder: str):
    """The Hadoop file system of a folder, and the folder as a path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if the folder is missing. Names that start with a dot are left out."""
    system, path = open_folder(spark, folder)
    found = [entry.getPath().getName() for entry in system.listStatus(path)] if system.exists(path) else []
    return sorted(name for name in found if not name.startswith("."))


def read_text(spark: SparkSession, file: str) -> str:
    system, path = open_folder(spark, file)
    stream = system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, file: str, text: str) -> bool:
    """Create a file with all of `text`, or change nothing and return False if it exists.

    The text is written beside the file and moved there, so a writer that dies
    half-way leaves no file with half of it.
    """
    system, path = open_folder(spark, file)
    draft = spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), f".{path.getName()}-{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not system.exists(path) and system.rename(draft, path):
        return True
    system.delete(draft, False)
    return False

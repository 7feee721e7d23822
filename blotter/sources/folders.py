"""Hadoop FileSystem helpers for folders and small files on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made_here: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_unique_folder(
    spark: SparkSession, parent: str, prefix: str, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If `temporary`, it is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    _made_here.add(path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if `create_unique_folder` created it in this process."""
    if path not in _made_here:
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _made_here.discard(path)
    return True


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. Fails if the destination already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, destination_path = _get_filesystem_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(f"{destination} was written by someone else")
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a possibly compressed file. Returns None if the file is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        return getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a file atomically by renaming a hidden temporary file. Fails if the file already exists."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")

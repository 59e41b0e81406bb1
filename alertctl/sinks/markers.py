"""Marker files for coordinating writers, accessed through Spark's Hadoop file system."""

import os
import tempfile
import time
from contextlib import closing
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from alertctl.paths import resolve_hadoop_path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def age_seconds(spark: SparkSession, path: str) -> float:
    """Return the number of seconds since a file was last modified."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return time.time() - fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def create_if_absent(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically create a file containing ``text`` unless it exists. Exactly one concurrent caller gets True.

    The text is written to a temporary file, which is then hard-linked (local disk) or renamed (elsewhere). The
    file system must therefore atomically reject a rename onto an existing file, as HDFS does.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return _create_via_link(uri.getPath(), text)
    return _create_via_rename(spark, path, text)


def _create_via_link(path: str, text: str) -> bool:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tempfile.TemporaryDirectory(dir=os.path.dirname(path), prefix=".") as temp_dir:
        with open(f"{temp_dir}/draft", "w", encoding="utf-8") as temp_file:
            temp_file.write(text)
        try:
            os.link(temp_file.name, path)
        except FileExistsError:
            return False
    return True


def _create_via_rename(spark: SparkSession, path: str, text: str) -> bool:
    temp_path = f"{path}.{uuid4().hex}"
    write_text(spark, temp_path, text)
    (fs, hadoop_path), (_, temp_hadoop_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, temp_path)
    try:
        return not fs.exists(hadoop_path) and fs.rename(temp_hadoop_path, hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    finally:
        fs.delete(temp_hadoop_path, False)

"""Read-only path utilities backed by the same Hadoop file system that Spark uses."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the directory at ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def literal(path: str) -> str:
    """Escape brackets, braces and wildcards in ``path`` so Spark readers do not treat it as a glob pattern."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain a file named ``marker``."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{literal(parent)}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(glob_path) or []
    ]


def overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    candidate_parent, candidate_child = sorted(
        qualify_path(spark, path) for path in (first_path, second_path)
    )
    return candidate_child.startswith(candidate_parent)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and a trailing slash."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

"""Versioned snapshot tables on shared storage.

A snapshot table is a folder of complete versions ``v=<n>``; a version
counts once its ``_SUCCESS`` marker is written, and readers take the
highest committed one. Writers never touch an existing version, so a job
that dies half-way leaves the table as it was, and re-running the same
change produces the same next version.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jroot):
        return []
    versions = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append((int(name[2:].split("-")[0]), status.getPath().toString()))
    return sorted(versions)


def snapshot_path(root: str, version: int) -> str:
    return posixpath.join(root, f"v={version:012d}")


def write_version(df: DataFrame, root: str, version: int, options: dict | None = None) -> None:
    """Write ``df`` as a version unless that is committed already, so a repeated batch changes nothing.

    What an attempt left that stopped half-way stays where it is and never counts.
    """
    spark = df.sparkSession
    if any(v == version for v, _ in committed_versions(spark, root)):
        return
    target = snapshot_path(root, version)
    if path_exists(spark, target):
        target = f"{target}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(**(options or {})).parquet(target)


def read_before(spark: SparkSession, root: str, version: int, schema: str | StructType) -> DataFrame:
    """The latest version before ``version``; no rows if there is none."""
    earlier = [path for v, path in committed_versions(spark, root) if v < version]
    return spark.read.schema(schema).parquet(earlier[-1]) if earlier else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """The rows of all committed versions together, where each version holds the rows that one batch added."""
    paths = list(dict(committed_versions(spark, root)).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(previous: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``previous`` with rows matching ``changes`` on ``keys`` (NULL equals NULL) replaced by them."""
    if previous is None:
        return changes
    cond = [previous[k].eqNullSafe(changes[k]) for k in keys]
    return previous.join(changes.select(*keys), cond, "left_anti").unionByName(changes)


def next_version(spark: SparkSession, root: str) -> int:
    versions = committed_versions(spark, root)
    return versions[-1][0] + 1 if versions else 0

"""Tables that change a few parts at a time, on shared storage.

Rows lie in parts, such as days, that follow from their keys. Each change writes
new folders for the parts it touches, then a version of the *manifest*: the list
of the folders that make up the table. Parts that a change does not touch are not
read or written again, so its cost does not grow with the table's history. The
manifest is a snapshot table, so readers see a change whole or not at all, and a
repeated change finds its version there and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.sinks import join_path
from vigil.sources.snapshots import committed_versions, next_version, path_exists, read_before, upsert, write_version

PART = "_part"
MANIFEST = "part long, folder string"


def day_of(time_col: str) -> Column:
    """A part for each UTC day of a timestamp."""
    return F.floor(F.unix_micros(time_col) / 86_400_000_000)


def _folders(spark: SparkSession, root: str, version: int) -> dict[int, str]:
    """Part and folder of the table as it was before ``version``: a short row for each part."""
    return dict(read_before(spark, join_path(root, "manifest"), version, MANIFEST).collect())


def merge_parts(changes: DataFrame, root: str, keys: list[str], part: Column, version: int | None = None) -> None:
    """Upsert ``changes`` by ``keys``, rewriting only the parts that hold their keys.

    ``part`` is a whole number computed from the keys alone (NULL counts as 0). Without a ``version`` the change
    becomes the next one; a version that exists already is left as it is.
    """
    spark, manifest = changes.sparkSession, join_path(root, "manifest")
    if version is None:
        version = next_version(spark, manifest)
    elif any(v == version for v, _ in committed_versions(spark, manifest)):
        return
    columns = changes.schema
    changes = changes.withColumn(PART, F.coalesce(part.cast("long"), F.lit(0))).persist()
    folders = _folders(spark, root, version)
    touched = [r[0] for r in changes.select(PART).distinct().collect()]
    old = [folders[p] for p in touched if p in folders]
    stored = spark.read.schema(columns).parquet(*old).withColumn(PART, F.coalesce(part.cast("long"), F.lit(0))) if old else None
    if touched:
        # An attempt that stopped half-way leaves a folder that no manifest names.
        target = join_path(root, "rows", f"{version:012d}-{uuid.uuid4().hex[:12]}")
        # Rebalancing splits large parts over several files and keeps small ones whole.
        upsert(stored, changes, keys).hint("rebalance", PART).write.partitionBy(PART).parquet(target)
        folders |= {p: join_path(target, f"{PART}={p}") for p in touched}
    changes.unpersist()
    write_version(spark.createDataFrame(sorted(folders.items()), MANIFEST).coalesce(1), manifest, version)


def read_parts(spark: SparkSession, root: str, schema, parts: list[int] | None = None) -> DataFrame:
    """The table as of its latest change, or only some of its ``parts``."""
    manifest = join_path(root, "manifest")
    folders = _folders(spark, root, next_version(spark, manifest)) if path_exists(spark, manifest) else {}
    chosen = [folder for p, folder in folders.items() if parts is None or p in parts]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)

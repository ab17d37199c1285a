"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.workspace import run_dir


def stored(df: DataFrame, job: str, passing: list[str] | None = None) -> DataFrame:
    """``df`` written once to a new folder of the shared run area and read back.

    Cuts the lineage: later steps read files that outlive any executor. A folder that is
    only needed for a while is noted in ``passing``, for ``remove_passing``.
    """
    path = run_dir(df.sparkSession, job)
    if passing is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_passing(spark: SparkSession, passing: list[str]) -> None:
    """Remove the folders that ``stored`` has made and noted in ``passing``."""
    for path in passing:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    passing.clear()


def location() -> tuple[Column, Column]:
    """``file, row`` of a table read from files: which row it is, whatever its id. ``file`` is a hash of the path."""
    return F.xxhash64("_metadata.file_path").alias("file"), F.coalesce("_metadata.row_index", F.lit(-1)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]

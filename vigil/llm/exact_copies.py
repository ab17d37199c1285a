"""Exact de-duplication as a stream with disk-backed state that never expires.

Documents arrive as small records: a digest of the text, a stable id, and where the
text lies (file and row). A streaming aggregation keeps one entry per digest in a
RocksDB state store: the document to keep, its location, and how often the text was
seen. Counts combine inside each task first, so a text with countless copies is no
hot spot. Every hit is then checked byte by byte against the text of the kept
document, fetched by its location; texts that merely share a digest are told apart.

The state outlives a run. When files have been added to the documents, a later run
with the same folder lets only their rows arrive, and they meet all earlier texts there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.snapshots import path_exists

#: State lies in RocksDB, which must not reserve disk space for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Arrival records that the state takes in at a time; they have about 100 bytes each.
BATCH_BYTES = 64 << 30
#: The copies of one text are compared with it in tasks of about this many.
COPIES_TOGETHER = 1000


def find_copies(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256), batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``id, keep_id, group_size, kept, digest, file, row`` for every row of ``docs``.

    ``docs`` must be read from files, since locations are file paths and row numbers.
    ``file, row`` is the ``location``, which tells rows with equal or null ids apart.
    Of rows with equal text, the one with the largest id stays; a null id counts as the
    smallest, and of rows with equal ids only the last in location order stays. A null
    text is an empty one; very long texts count whole. An empty table gives no rows.
    ``work_dir`` takes the arrival records, the stream's checkpoint and the state's output.
    A later run may use it again if ``docs`` still has all earlier files, unchanged, and perhaps
    new ones; a run that was stopped is continued in the same way.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    arriving = docs.select(digest(text).alias("digest"), place.alias("place"))
    if path_exists(spark, f"{work_dir}/arrivals/_SUCCESS"):
        # An outer join keeps the texts out of the shuffle: an anti-join would move below their digests.
        known = spark.read.parquet(f"{work_dir}/arrivals").select(F.col("place.file").alias("known")).distinct()
        arriving = arriving.join(known, F.col("place.file") == F.col("known"), "left").where("known IS NULL").drop("known")
    arriving.write.mode("append").parquet(f"{work_dir}/arrivals")
    arrivals = spark.read.parquet(f"{work_dir}/arrivals")
    _keep_state(arrivals, work_dir, batch_bytes)
    groups = (spark.read.parquet(f"{work_dir}/groups").groupBy("digest")
              .agg(F.max("keeper").alias("keeper"), F.max("n").alias("n")))

    found = arrivals.join(groups, "digest")
    texts = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
                        text.alias("text"))
    shared = (found.where("n > 1").select("digest", "place", "place.file", "place.row", (F.col("place") == F.col("keeper")).alias("keeps"),
                                          F.ceil(F.col("n") / COPIES_TOGETHER).alias("parts"))
              .join(texts, ["file", "row"]).select("digest", "place", "keeps", "parts", "text"))
    # The kept text goes to each part of its copies.
    keepers = shared.where("keeps").select("digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                           F.col("text").alias("kept_text"))
    copies = shared.where("NOT keeps").withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")))
    clashes = copies.join(keepers, ["digest", "part"]).where("text != kept_text").select("digest", "place", "text")
    clashes_dir = f"{work_dir}/clashes-{uuid.uuid4().hex}"
    clashes.write.parquet(clashes_dir)
    clashes = spark.read.parquet(clashes_dir)
    if not clashes.isEmpty():
        found = _apart(found, clashes)
    return found.select(F.col("place.id").alias(id_col), F.col("keeper.id").alias("keep_id"),
                        F.col("n").alias("group_size"), (F.col("place") == F.col("keeper")).alias("kept"), "digest",
                        F.xxhash64("place.file").alias("file"), "place.row")


def _keep_state(arrivals: DataFrame, work_dir: str, batch_bytes: int) -> None:
    """Run all new arrivals through the state; each batch writes the entries that it changed."""
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        state = (spark.readStream.schema(arrivals.schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{work_dir}/arrivals")
                 .groupBy("digest").agg(F.max("place").alias("keeper"), F.count("*").alias("n")))
        arrivals.limit(0).select("digest", F.col("place").alias("keeper"), F.lit(0).cast("long").alias("n")) \
            .write.mode("ignore").parquet(f"{work_dir}/groups/batch=none")
        query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{work_dir}/checkpoint")
                 .foreachBatch(lambda changed, batch: changed.write.mode("overwrite")
                               .parquet(f"{work_dir}/groups/batch={batch}")).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def _apart(found: DataFrame, clashes: DataFrame) -> DataFrame:
    """``found`` with texts that only share a digest moved to groups of their own."""
    own = clashes.groupBy("digest", "text").agg(F.max("place").alias("own_keeper"), F.count("*").alias("own_n"))
    moved = clashes.join(own, ["digest", "text"]).select(F.col("place").alias("moved"), "own_keeper", "own_n")
    fewer = clashes.groupBy("digest").agg(F.count("*").alias("strangers"))
    return (found.join(moved, F.col("place") == F.col("moved"), "left").join(fewer, "digest", "left")
            .select("digest", "place", F.coalesce("own_keeper", "keeper").alias("keeper"),
                    F.coalesce("own_n", F.col("n") - F.coalesce("strangers", F.lit(0))).alias("n")))

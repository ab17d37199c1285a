"""Token counts kept in a cache of content digests.

The cache is a folder with one row per distinct text and tokenizer version.
A run looks up every document's digest there, encodes only the distinct texts
that are missing, and appends their counts. A text that many documents share
is encoded once, ever.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.encoding import file_version, load_encoder
from vigil.sources.snapshots import path_exists

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` for every row of ``docs``, in no order.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids
    each give their row. Other columns of ``docs`` are ignored. ``tokenizer_path``
    must exist on every worker. Two runs that fill the cache at the same time may
    store a count twice; readers take one of them.
    """
    spark = docs.sparkSession
    version_dir = f"{cache_dir.rstrip('/')}/tokenizer={file_version(tokenizer_path)}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    wanted = keyed.groupBy("digest").agg(F.min("id").alias("id"))
    if path_exists(spark, version_dir):
        wanted = wanted.join(spark.read.schema(CACHE_SCHEMA).parquet(version_dir), "digest", "left_anti")
    # One document of each missing digest is encoded; ids may be null or repeated.
    one = wanted.select(F.col("id").alias("first_id"), F.col("digest").alias("first_digest"))
    misses = keyed.join(one, keyed["id"].eqNullSafe(one["first_id"]) & (keyed["digest"] == one["first_digest"]),
                        "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            counts = [len(ids) for start in range(0, batch.num_rows, 256)
                      for ids in encoder(batch["text"][start:start + 256].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    misses.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(version_dir)

    cache = (spark.read.schema(CACHE_SCHEMA).parquet(version_dir)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(cache, "digest")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))

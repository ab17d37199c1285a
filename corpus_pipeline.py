"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages to the folder's documents. Each stage
writes its result to a new folder of the shared run area, and the next one reads it
from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import exact_copies, jobs, mixture, near_copies, packing, quality_model
from vigil.llm.staging import location, stored
from vigil.llm.words import word_count
from vigil.workspace import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_model.score_quality(docs, jobs.table(spark, tables_dir, "labels"), F.lit(False),
                                         carried=F.struct(*location()))
    return _rows_at(docs, scores.where(F.col("score") >= jobs.GOOD_SCORE).select("carried.*"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    found = exact_copies.find_copies(docs, run_dir(spark, "exact-copies"))
    return _rows_at(docs, found.where("kept"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each class of near-copies."""
    return _rows_at(docs, near_copies.near_copies(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's share asks for."""
    mixed = mixture.mix(docs, word_count(F.col("text")), jobs.SOURCE_WEIGHTS, jobs.SOURCE_PACES)
    return mixture.in_training_order(mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    pieces = packing.pack_documents(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS, jobs.END_ID)
    return pieces.withColumnRenamed("carried", "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``tables_dir``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs


def _rows_at(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` at the locations in ``chosen``: ids may be null or repeated."""
    rows = docs.select(F.struct("*").alias("doc"), *location())
    return rows.join(chosen.select("file", "row"), ["file", "row"], "left_semi").select("doc.*")

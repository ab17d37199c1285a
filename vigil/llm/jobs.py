"""The jobs of this package over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names,
on the driver and on every worker.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (chat, exact_copies, mixture, near_copies, packing, phrases, quality_model, repeats, risk_rules,
                       token_counts, url_rules, warc, whitening)
from vigil.llm.words import word_count
from vigil.workspace import run_dir, shared_root

#: Sources in order take these shares in turn; heavy ones lead early in training, light ones late.
SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_PACES = ((1.5, 1.0, 0.5), (0.75, 1.0, 1.25), (0.5, 1.0, 1.5))
SEQUENCE_TOKENS = 2048
#: Passages of this many words may occur once only.
REPEAT_WORDS = 35
END_ID = 1
LONG_TEXT_TOKENS = 1024
#: Texts that score lower are rejected.
GOOD_SCORE = 0.3
#: Tokens of a chat window, and how many turns of history it may repeat.
CHAT_TOKENS = 1024
CHAT_HISTORY = 2
#: Pages with shorter payloads are always stored in full.
SHORTEST_REVISIT = 100
#: Principal components that embeddings are whitened by.
COMPONENTS = 8
#: Which hosts (with their subdomains) and paths may be used.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
CAPTURED_AT = "2026-01-01T00:00:00Z"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences and a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS,
                                    END_ID, carried=F.crc32)
    return pieces.select("doc_id", "start", "length", F.col("carried").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than 1,024 tokens.

    All runs share one cache, so a text that an earlier run has counted is not encoded again.
    """
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file(),
                                       posixpath.join(shared_root(spark), "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_TEXT_TOKENS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, in order of first use."""
    mixed = mixture.mix(table(spark, tables_dir, "documents"), word_count(F.col("text")), SOURCE_WEIGHTS,
                        SOURCE_PACES, carried=["doc_id"])
    return (mixed.select("doc.doc_id", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("first_position"))
            .orderBy(F.asc_nulls_last("first_position"), "doc_id"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    judged = risk_rules.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_level", "safe_level")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    scored = quality_model.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_copies.find_copies(table(spark, tables_dir, "documents"), run_dir(spark, "exact-copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, and the records read back from them."""
    path = run_dir(spark, "page-archives")
    pages = warc.with_revisits(table(spark, tables_dir, "pages"), SHORTEST_REVISIT, "page_id", "url", "html")
    warc.write_archives(pages, path, CAPTURED_AT)
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("id").alias("page_id"), F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"), REPEAT_WORDS)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-copies and how many documents it is close to."""
    return near_copies.near_copies(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what reading the result gives back."""
    windows = chat.format_windows(conversations, tokenizer_file(), CHAT_TOKENS, CHAT_HISTORY)
    return chat.read_back(windows).withColumnRenamed("conversation", "conv_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which the embeddings vary most, each scaled to variance 1.

    ``deviation`` is null where it does not fit a long.
    """
    return (whitening.whiten(table(spark, tables_dir, "embeddings"), COMPONENTS)
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits them, and whether the page may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), rules)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words come together far more often than by chance."""
    return phrases.collocations(table(spark, tables_dir, "documents"))

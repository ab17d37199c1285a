"""Stages of the corpus pipeline on made-up rows with repeated and null ids."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def documents(spark, folder, rows):
    path = os.path.join(folder, "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_copy_stays_whatever_the_ids(spark, scratch):
    docs = documents(spark, scratch, [(1, "a")] * 3 + [(None, "b"), (None, "b"), (None, "c"), (2, "c"), (1, "d")])
    found = kept(corpus_pipeline.keep_one_exact_copy(spark, docs, scratch))
    assert found == sorted([(1, "a"), (None, "b"), (2, "c"), (1, "d")], key=str)


def test_one_near_copy_stays_whatever_the_ids(spark, scratch):
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abcd"]
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[0] + " more"), (None, texts[1]), (None, texts[1] + " more"),
            (None, texts[2]), (7, texts[2]), (5, texts[3])]
    found = kept(corpus_pipeline.keep_one_near_copy(spark, documents(spark, scratch, rows), scratch))
    assert [(i, t[0]) for i, t in found] == [(5, "a"), (5, "d"), (7, "c"), (None, "b")]


def test_a_rejected_text_goes_whatever_its_id(spark, scratch):
    rng = random.Random(2)
    good = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(60)) for _ in range(200)]
    junk = [t.replace(" ", "### ") for t in good[:50]]
    rows = [*enumerate(good), *enumerate(junk, 200), (3, junk[0]), (None, good[0]), (None, junk[1])]
    labels = [(i, int(i < 200)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    found = kept(corpus_pipeline.keep_good_texts(spark, documents(spark, scratch, rows), scratch))
    assert found == sorted([*enumerate(good), (None, good[0])], key=str)

"""Passages, near-copies, exact copies and token counts against plain-Python versions on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm import exact_copies, jobs, near_copies, repeats, token_counts

SCHEMA = "doc_id long, text string, size string, file string"


def made_up_texts(seed=3):
    """Short vocabularies, runs of one word, shared passages, near-copies, empty and null texts."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([35, 36, 60]))) for _ in range(5)]
    passages += [" ".join(["a"] * 40), " ".join(["a"] * 20 + ["b"] * 30)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 50)))
                 for _ in range(rng.randint(0, 4))]
        texts.append("\n".join(parts))
    for _ in range(10):
        base = [f"w{rng.randint(0, 99)}" for _ in range(rng.randint(3, 120))]
        for _ in range(rng.choice([1, 3, 12])):
            changed = list(base)
            changed[rng.randrange(len(base))] = "other"
            texts.append("\t".join(changed))
    return texts + [None, None, "", " \n ", "é" * 5000, "one two"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def stored_docs(spark, folder, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents"))
    return spark.read.parquet(os.path.join(folder, "documents"))


def words(text):
    return (text or "").encode().split()


def test_repeated_windows_go_everywhere(spark, scratch, texts):
    seen = Counter(tuple(w[i:i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    expected = {}
    for k, w in enumerate(map(words, texts)):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = repeats.remove_repeats(stored_docs(spark, scratch, texts), 35).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected
    assert sum(v[1] for v in expected.values()) > 1000


@pytest.mark.parametrize("bucket_sets", [8, 1000])
def test_near_copies_have_all_links(spark, scratch, texts, monkeypatch, bucket_sets):
    monkeypatch.setattr(near_copies, "BUCKET_SETS", bucket_sets)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words, texts)]
    label, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_copies.near_copies(stored_docs(spark, scratch, texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == dict(enumerate(zip(label, links)))


@pytest.mark.parametrize("bits", [256, 2])
def test_exact_copies_survive_digest_clashes(spark, scratch, texts, bits):
    digest = (lambda t: F.sha2(t, 256)) if bits == 256 else (lambda t: F.substring(F.sha2(t, 256), 1, 1))
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(text or "", []).append(k)
    expected = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    found = exact_copies.find_copies(stored_docs(spark, scratch, texts), os.path.join(scratch, "work"), digest=digest).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_exact_copies_meet_the_texts_of_earlier_runs(spark, scratch, texts, monkeypatch):
    monkeypatch.setattr(exact_copies, "COPIES_TOGETHER", 3)
    folder, work = os.path.join(scratch, "documents"), os.path.join(scratch, "work")
    sent = []
    for arrivals in (texts, texts[:40] + ["new", None, "new"], [], ["new", texts[60]]):
        rows = [(len(sent) + i, t, "clash", "clash") for i, t in enumerate(arrivals)]
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(folder)
        sent += arrivals
        groups = {}
        for k, text in enumerate(sent):
            groups.setdefault(text or "", []).append(k)
        expected = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
        found = exact_copies.find_copies(spark.read.parquet(folder), work, batch_bytes=1).collect()
        assert len(found) == len(sent)
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    arrived = spark.read.parquet(os.path.join(work, "arrivals"))
    assert arrived.count() == len(sent)
    assert len([f for f in os.listdir(os.path.join(work, "groups")) if f.startswith("batch=")]) > 4


def test_empty_tables_give_no_rows(spark, scratch):
    docs = stored_docs(spark, scratch, ["x"]).where("doc_id < 0")
    assert repeats.remove_repeats(docs, 35).count() == 0
    assert near_copies.near_copies(docs).count() == 0
    assert exact_copies.find_copies(docs, os.path.join(scratch, "work")).count() == 0


def test_token_counts_agree_with_the_tokenizer_library(spark, scratch, texts):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*texts, "a <|endoftext|> b", "don't  stop  now 123", "日本語 текст",
             "a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    library = tokenizers.Tokenizer.from_file(path)
    expected = {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for k, t in enumerate(texts)}
    docs, cache = stored_docs(spark, scratch, texts), os.path.join(scratch, "cache")
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected
    [version] = [d for d in os.listdir(cache) if d.startswith("tokenizer=")]
    assert spark.read.parquet(os.path.join(cache, version)).count() == len({t or "" for t in texts})


def test_later_runs_find_the_stored_counts(spark, scratch, monkeypatch):
    docs = stored_docs(spark, scratch, [f"{scratch} one", f"{scratch} two three"])
    monkeypatch.setattr(jobs, "table", lambda *_: docs)
    encoded, count = [], token_counts.count_tokens

    def counted(docs, tokenizer, cache):
        rows = lambda: sum(spark.read.parquet(e.path).count() for e in os.scandir(cache)) if os.path.isdir(cache) else 0
        before = rows()
        found = count(docs, tokenizer, cache)
        encoded.append(rows() - before)
        return found

    monkeypatch.setattr(token_counts, "count_tokens", counted)
    first, second = (sorted(jobs.document_token_counts(spark, scratch).collect()) for _ in range(2))
    assert first == second and len(first) == 2 and encoded == [2, 0]


def test_digest_is_of_the_text(spark, scratch):
    found = exact_copies.find_copies(stored_docs(spark, scratch, ["x"]), os.path.join(scratch, "work")).first()
    assert found["digest"] == hashlib.sha256(b"x").hexdigest()

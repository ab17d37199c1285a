"""Packing, mixing, rules, classifier, chats and archives on made-up rows, odd ones included."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import chat, mixture, packing, quality_model, risk_rules, warc
from vigil.llm.words import word_count


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(spark, scratch, tokenizer):
    import tokenizers

    rng = random.Random(1)
    texts = [" ".join(rng.choice(["ba", "lo", "ne"]) for _ in range(rng.randint(0, 900))) for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    pieces = packing.pack_documents(docs, tokenizer, 256, 1).collect()
    library, ids = tokenizers.Tokenizer.from_file(tokenizer), {}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(ids.get(p["doc_id"], b"")) and len(p["carried"]) == 4 * p["length"]
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + bytes(p["carried"])
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    for k, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids[k] == b"".join(i.to_bytes(4, "little") for i in expected)
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.97 * 256 * len(filled)
    assert packing.pack_documents(docs.where("doc_id < 0"), tokenizer, 256, 1).count() == 0


def test_long_runs_of_blanks_are_packed_and_formatted(spark, tokenizer):
    blanks = " " * 1_200_000 + "b"
    docs = spark.createDataFrame([(1, blanks), (2, "\n" * 1_200_000)], "doc_id long, text string")
    encode = packing.load_encoder(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, 2048, 1).groupBy("doc_id").agg(F.sum("length")).collect()
    assert dict(map(tuple, pieces)) == {1: len(encode([blanks])[0]) + 1, 2: len(encode(["\n" * 1_200_000])[0]) + 1}
    # A made-up chat.
    turns = spark.createDataFrame([(1, 0, "user", blanks), (1, 1, "assistant", blanks)],
                                  "conv_id long, turn int, role string, text string")
    back = chat.read_back(chat.format_windows(turns, tokenizer, 1024, 2)).first()
    assert back["n_turns"] == 2 and back["loss_chars"] == len(blanks)


def test_packing_keeps_the_order_of_the_table(spark, scratch, tokenizer):
    rng = random.Random(5)
    texts = ["ba " * rng.randint(1, 600) for _ in range(3000)]
    texts[30] = texts[1500] = texts[2970] = "lo ne " * 40  # one document, used three times
    rows = [(7 if i in (30, 1500, 2970) else i + 10, t, i) for i, t in enumerate(texts)]
    path = os.path.join(scratch, "ordered")
    (spark.createDataFrame(rows, "doc_id long, text string, at int").repartitionByRange(5, "at")
     .sortWithinPartitions("at").drop("at").write.parquet(path))
    pieces = packing.pack_documents(spark.read.parquet(path), tokenizer, 256, 1).collect()
    last = max(p["sequence_id"] for p in pieces)
    assert {p["sequence_id"] for p in pieces} == set(range(last + 1))
    tokens, before = {p["doc_id"]: p["doc_tokens"] for p in pieces}, [0]
    for doc_id, _, _ in rows:
        before.append(before[-1] + tokens[doc_id])
    off = sorted(abs(p["sequence_id"] / last - before[p["doc_id"] - 10] / before[-1]) for p in pieces if p["doc_id"] != 7)
    assert sum(off) / len(off) < 0.04 and off[len(off) * 19 // 20] < 0.15
    uses = sorted(p["sequence_id"] / last for p in pieces if p["doc_id"] == 7 and p["start"] == 0)
    assert uses == pytest.approx([0.01, 0.5, 0.99], abs=0.1)


def test_plans_hold_exactly_the_demand():
    demand = {3: 1000, 7: 401, 10: 77, 16: 5}
    patterns = packing.cutting_stock(demand, 16)
    assert all(sum(s * c for s, c in content.items()) <= 16 for content, _ in patterns)
    assert {s: sum(c.get(s, 0) * n for c, n in patterns) for s in demand} == demand
    assert sum(n for _, n in patterns) <= 1.02 * sum(s * n for s, n in demand.items()) / 16 + 2


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 4 else f"s{i % 5}", "x") for i in range(400)] + [(7, None, "s0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixture.mix(docs, word_count(F.col("text")), (5, 2, 1), ((1.5, 0.5), (1, 1), (0.5, 1.5)))
    found = mixed.collect()
    assert len(found) == 401 and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    assert all(len(r["positions"]) == math.ceil(r["taken"] / max(r["size"], 1)) for r in found)
    assert all(0 <= p < 1 for r in found for p in r["positions"])
    for source in {r["doc"]["source"] for r in found}:
        own = [r for r in found if r["doc"]["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    # Every use is the whole text, so each source meets its target to within one document.
    uses = mixture.in_training_order(mixed).collect()
    assert Counter(uses) == Counter(r["doc"] for r in found for _ in r["positions"])
    for source in {r["source"] for r in uses}:
        target = next(r["target"] for r in found if r["doc"]["source"] == source)
        assert -1 <= sum(len(r["text"].split()) for r in uses if r["source"] == source) - target < 7
    assert mixture.mix(docs.limit(0), word_count(F.col("text")), (5,), ((1, 1),)).count() == 0


def test_a_long_document_is_never_cut(spark):
    long = "one  two\n\nthree\tfour " * 50
    docs = spark.createDataFrame([(1, long, "a"), (2, "w " * 10, "b")], "doc_id long, text string, source string")
    mixed = mixture.mix(docs, word_count(F.col("text")), (1, 9), ((1, 1), (1, 1)))
    assert {r["doc"]["doc_id"]: r["taken"] for r in mixed.collect()}[1] < 200
    assert [r["text"] for r in mixture.in_training_order(mixed).collect() if r["doc_id"] == 1] == [long]


def test_source_targets_share_out_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixture.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found["a"] == 30 and found["c"] == 0
    # b weighs 2; null comes last, fourth, and weighs 5: its 1,057 stay below three times its size.
    assert found["b"] == pytest.approx(1480 * 2 / 7) and found[None] == pytest.approx(1480 * 5 / 7)


def test_binomial_bound_is_exact(spark):
    row = spark.range(1).select(risk_rules.binomial_tail(F.lit(3).cast("long"), F.lit(120).cast("long"), 0.05)).first()[0]
    assert row == pytest.approx(sum(math.comb(120, i) * 0.05**i * 0.95**(120 - i) for i in range(4)))


def test_rules_keep_good_texts_and_count_repeats(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(60)) for _ in range(200)]
    junk = [t.replace(" ", "### ") for t in good[:50]]
    odd = [None, "", " ".join(map(str, range(12))) + " " + " ".join(map(str, range(12)))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk + odd)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(i, 0) for i in range(200, 250)] + [(251, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in risk_rules.judge(docs, labels).collect()}
    assert sum(found[i]["kept"] for i in range(200)) >= 190 and not any(found[i]["kept"] for i in range(200, 250))
    assert found[250]["n_words"] == 0 and found[250]["base_failed"] and not found[251]["kept"]
    assert found[252]["n_repeat_words"] == 24
    scores = quality_model.score_quality(docs, labels, F.col("id") % 5 == 0).collect()
    held = [r for r in scores if r["held_out"] and r["doc_id"] < 250]
    assert all((r["score"] >= 0.3) == (r["doc_id"] < 200) for r in held) and len(scores) == 253


def test_chats_round_trip(spark, tokenizer):
    # Made-up turns, with control strings that must survive.
    turns = [(1, 0, "system", "be <s> brief")] + [(1, k, ("assistant", "user")[k % 2], f"{k} </s> <\\s> " + "word " * 90) for k in range(1, 12)]
    turns += [(2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = sorted(chat.format_windows(df, tokenizer, 400, 1).collect(), key=lambda w: (w["conversation"], w["window"]))
    back, learnt = {1: [], 2: []}, {1: [], 2: []}
    for w in windows:
        back[w["conversation"]] += chat.read_turns(w["text"])[w["repeated"]:]
        learnt[w["conversation"]] += [chat.unescape(w["text"][s["start"]:s["end"]]) for s in w["loss"]]
        assert w["n_tokens"] <= 400
        assert w["conversation"] == 2 or w["text"].startswith("<s>system\n")
    for conversation in (1, 2):
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert back[conversation] == expected
        assert learnt[conversation] == [t for r, t in expected if r == "assistant"]
    assert chat.read_back(chat.format_windows(df.limit(0), tokenizer, 400, 1)).count() == 0


def test_archives_round_trip(spark, scratch):
    rng = random.Random(4)
    pages = [(i, f"http://a.example/{i}\r\n", "".join(chr(rng.choice([65, 233, 10, 0x65E5])) for _ in range(i * 9))) for i in range(120)]
    pages += [(500, None, pages[90][2]), (501, "u", pages[90][2]), (502, "u", pages[3][2]), (503, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    path = os.path.join(scratch, "archives")
    warc.write_archives(warc.with_revisits(df, 100, "page_id", "url", "html"), path, "2026-01-01T00:00:00Z")
    found = {r["id"]: r for r in warc.read_archives(spark, path).collect()}
    assert {i for i, r in found.items() if r["record_type"] == "revisit"} == {500, 501} and found[500]["refers_to"] == 90
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i]["n_bytes"] == len(data) and (i in (500, 501) or bytes(found[i]["payload"]) == data)


def test_archives_keep_to_their_size_even_for_one_very_common_page(spark, scratch):
    rng = random.Random(5)
    made_up = lambda n: "".join(chr(rng.randrange(32, 127)) for _ in range(n))
    common, huge = made_up(3000), made_up(400_000)
    pages = [(i, "u", common if i % 3 == 0 else made_up(3000)) for i in range(600)] + [(1000, "u", huge)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = os.path.join(scratch, "archives")
    # Under the limit for revisits, copies are stored in full.
    warc.write_archives(warc.with_revisits(df, 5000, "page_id", "url", "html"), path, "2026-01-01T00:00:00Z", archive_bytes=100_000)
    sizes = sorted(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert len(sizes) > 10 and sizes[-2] <= 100_000 < sizes[-1]
    found = {r["id"]: bytes(r["payload"]).decode() for r in warc.read_archives(spark, path).collect()}
    assert found == {i: html for i, _, html in pages}


def test_archives_of_other_writers_are_read(spark, scratch):
    import struct
    import zstandard

    rows = [{"id": i, "url": "u", "payload": f"page {i} ".encode() * 50, "refers_to": None} for i in range(300)]
    records = [warc._record(r | {"digest": hashlib.sha256(r["payload"]).hexdigest()}, "2026-01-01T00:00:00Z") for r in rows]
    dictionary = zstandard.train_dictionary(4096, records)
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    writer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=True)
    frames = []
    for record in records:
        stream = writer.compressobj()
        frames.append(stream.compress(record) + stream.flush())
    with open(os.path.join(scratch, "other.warc.zst"), "wb") as file:
        file.write(struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed + b"".join(frames))
    found = {r["id"]: bytes(r["payload"]) for r in warc.read_archives(spark, scratch).collect()}
    assert found == {r["id"]: r["payload"] for r in rows}


def test_damaged_archives_are_refused():
    import zstandard

    # A made-up record whose length is wrong.
    record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n"
    with pytest.raises(ValueError):
        list(warc._parsed(memoryview(zstandard.ZstdCompressor().compress(record)), "made-up"))


def test_classifier_finds_the_least_risk():
    rng = np.random.default_rng(6)
    good, other = rng.normal(1, 1, (300, 3)), np.concatenate([rng.normal(1, 1, (700, 3)), rng.normal(-1, 1, (300, 3))])
    good[:, 2] = other[:, 2] = 1

    def risk(w):
        loss = lambda z: np.log1p(np.exp(z)).mean()
        on_bad = loss(other @ w) - 0.6 * loss(good @ w)
        return 0.6 * loss(-good @ w) + max(0, on_bad) + quality_model.RIDGE / 2 * w @ w

    def halves(tried):
        return quality_model.means(sum(quality_model.bad_loss_sums(part, tried) for part in (other[:123], other[123:])), len(other))

    found = quality_model.fit(good, halves, 0.6)
    assert all(risk(found) <= risk(found + rng.normal(0, size, 3)) + 1e-6 for size in (0.01, 0.1, 1.0) for _ in range(200))
    assert halves(found[None]).loss[0] == pytest.approx(np.log1p(np.exp(other @ found)).mean())

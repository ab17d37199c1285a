"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from vigil.llm import phrases


def plain(rows, longest, least, percent, first):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *p), a in frequent.items():
        size = len(p)
        if any(q[0] == lang and len(q) - 1 > size and 100 * b >= percent * a
               and any(list(q[i:i + size]) == p for i in range(1, len(q) - size + 1)) for q, b in frequent.items()):
            continue
        parts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, size)]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    found.sort()
    ranks, out = Counter(), []
    for lang, score, a, p, l, r in found:
        ranks[lang] += 1
        if ranks[lang] <= first:
            out.append((lang, ranks[lang], p.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("group_bytes, marks, percent, first", [(8 << 20, 1 << 26, 100, 2000), (50, 64, 60, 15)])
def test_collocations_agree_with_a_plain_count(spark, monkeypatch, group_bytes, marks, percent, first):
    if marks == 64:  # a crowded table of marks, and no broadcasts
        monkeypatch.setattr(phrases, "MARKS", marks)
        monkeypatch.setattr(phrases, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(phrases, "GROUP_BYTES", group_bytes)
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "é", "Ab", "ab", "x\x1fy", "\x85", "de", "of the same", "of the same kind", "日本"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", " \x0b"])
                     for _ in range(rng.randint(0, 60))) for _ in range(120)]
    rows = [(t, rng.choice(["en", "en", "fr", None, "und", ""])) for t in texts]
    rows += [(None, "en"), ("", None), (" . ", "xx"), ("a" * 200_000 + " b a b", "en"), ("a " * 30_000, "en"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, word string, place int").repartition(3)
    found = phrases.collocations(docs, 5, 8, percent, first)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 5, 8, percent, first))
    assert found.where("length(phrase) - length(replace(phrase, ' ', '')) = 4").count()


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0

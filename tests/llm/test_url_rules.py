"""URL rules against a plain search through all rules, on made-up addresses."""

import random
import re

from pyspark.sql import functions as F

from vigil.llm import url_rules


def plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p) for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits)[2] if fits else None
    return host, path, rule, "block" if any(h + p == rule and v == "block" for h, p, v in rules) else "allow"


def test_rules_agree_with_a_plain_search(spark):
    rng = random.Random(7)
    label = lambda: rng.choice("abcde") * rng.randint(1, 2)
    hosts = [".".join(label() for _ in range(rng.randint(1, 4))) for _ in range(200)]
    paths = ["", "/", *("/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, 4))) for _ in range(60))]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(150)]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?a://b/c', '#d'])}" for _ in range(3000)]
    urls += [None, "", "no scheme", "://", "http://", "http://ÄA.b/x\ny", "http://A.B?x", "http://a.b/" + "x" * 500_000,
             "http://" + "a." * 50_000 + "b/", urls[0], urls[0]]
    pages = spark.createDataFrame([(i % 3000 or None, u, "clash", "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, key string, host string").repartition(4)
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("a", None, "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table).collect()
    expected = [(i % 3000 or None, *plain(u, rules)) for i, u in enumerate(urls)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r["verdict"] for r in found if r["rule"]} == {"allow", "block"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {(r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {(None, "allow")}


def test_crowded_filters_are_corrected_by_later_ones(spark, monkeypatch):
    # Two words for all keys: every filter lets many wrong keys pass.
    monkeypatch.setattr(url_rules, "MOST_WORDS", 40)
    keys = spark.range(3000).select(F.concat(F.lit("key"), "id").alias("key"), "id")
    listed = keys.where("id % 20 = 0").select("key")
    is_listed = url_rules.cascade(listed, keys.select("key"), 3000)
    assert {r["key"] for r in keys.where(is_listed(F.col("key"))).collect()} == {r["key"] for r in listed.collect()}

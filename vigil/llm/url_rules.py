"""URL rules looked up in a cascade of Bloom filters instead of a join.

The first filter holds the listed keys. It also lets some other keys pass, so the
second holds those, the third the listed keys that the second lets pass, and so on
until nothing is left to correct. All keys that the pages could ask for are known,
hence the cascade answers exactly, from a few bytes per listed key in each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import let, stored

#: A filter takes at most this many words of 64 bits (16 MB), enough for 8 million keys.
MOST_WORDS = 1 << 21
#: A key sets this many bits of one word, and a word has at most four keys on average.
KEY_BITS, WORD_KEYS = 4, 4
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; empty without it."""
    return _lower(_after_scheme(url, r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)", 1)


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column, pattern: str, group: int) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), pattern, group)).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` holds ``host, path, verdict`` (allow or block). A rule fits its host and all subdomains where the
    page's path starts with the rule's. Of several, the longest wins, and of equally long ones the one with the
    longer host; a rule listed with both verdicts blocks. Pages that no rule fits have a null ``rule`` and are allowed,
    those with a null url or one without ``://`` among them. Repeated rows and null ids each give their row; other
    columns are ignored. Rules with a null are left out; no rules allow everything. More than about 8 million
    rules raise an error, as every task holds their filter.
    """
    listed = stored(rules.dropna(subset=["host", "path", "verdict"])
                    .select(_lower(F.col("host")).alias("host"), "path", "verdict")
                    .groupBy("host", "path").agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
                    .withColumn("key", F.concat("host", "path")), "url-rules")
    # How many labels and characters a rule's host and path have: a page is looked up once for each such shape.
    shapes = [tuple(s) for s in listed.select(_labels(F.col("host")), F.length("path")).distinct().collect()]
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    keys = F.filter(F.array(*(_key(labels, length) for labels, length in sorted(shapes))), lambda k: k.isNotNull())
    if not shapes:
        return parts.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))

    asked = parts.select(F.explode(keys).alias("key"))
    is_listed = cascade(listed.select("key"), asked, parts.count() * len(shapes))
    blocks = cascade(listed.where("blocks").select("key"), listed.select("key"), listed.count())
    order = lambda k: F.struct(F.length(k).alias("length"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key"))
    rule = F.array_max(F.transform(F.filter(keys, is_listed), order))["key"]
    return (parts.withColumn("rule", rule)
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.when(blocks(F.col("rule")), BLOCK).otherwise(ALLOW).alias("verdict")))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _key(labels: int, length: int) -> Column:
    """The page's key for rules of one shape; null if its host or path is too short."""
    long_enough = (_labels(F.col("host")) >= labels) & (F.length("path") >= length)
    return F.when(long_enough, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))


def cascade(listed: DataFrame, asked: DataFrame, n_asked: int):
    """A function from a key column to whether the key is ``listed``, exact for all keys in ``asked``.

    Both tables have one column, ``key``. ``n_asked`` is at least the number of different keys in ``asked``.
    """
    n = listed.count()
    filters, inside = [], listed
    while n:
        passes = _bloom_filter(inside, n, max(n, n_asked), len(filters))
        filters.append(passes)
        wrong = asked.where(passes(F.col("key"))).distinct()
        if len(filters) == 1:
            wrong = wrong.join(listed, "key", "left_anti")
        inside, asked, n_asked = stored(wrong, "url-keys"), inside, n
        n = inside.count()
    # Listed means: passes the first and is not among the keys that the rest of the cascade corrects.
    return lambda key: reduce(lambda rest, passes: passes(key) & ~rest, reversed(filters), F.lit(False))


def _bloom_filter(keys: DataFrame, n: int, n_asked: int, level: int):
    """A function from a key column to whether the key may be one of ``keys``; about ``n`` of ``n_asked`` others pass."""
    # A word with c keys lets another one pass in (KEY_BITS * c / 64) ** KEY_BITS of all cases.
    per_word = min(WORD_KEYS, 64 / KEY_BITS * (n / n_asked) ** (1 / KEY_BITS))
    n_words = int(n / per_word) + 1
    if n > MOST_WORDS * WORD_KEYS:
        raise ValueError(f"{n} keys are too many for a filter that every task holds")
    n_words = min(n_words, MOST_WORDS)
    # Each level has hashes of its own, so keys that clash in one are told apart by another.
    hashed = lambda key: F.xxhash64(F.lit(level), key)
    word = lambda h: F.pmod(F.shiftright(h, 6 * KEY_BITS), F.lit(n_words)).cast("int")
    bit = lambda h, k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(63).cast("int"))
    bits = lambda h: reduce(Column.bitwiseOR, (bit(h, k) for k in range(KEY_BITS)))

    spark = keys.sparkSession
    set_bits = keys.select(hashed(F.col("key")).alias("h")).select(word(F.col("h")).alias("word"), bits(F.col("h")).alias("bits"))
    words = (set_bits.union(spark.range(n_words).select(F.col("id").cast("int"), F.lit(0).cast("long")))
             .groupBy("word").agg(F.bit_or("bits").alias("bits"))
             .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
             .select(F.array_join(F.transform("words", lambda w: w["bits"].cast("string")), " ")).first()[0])
    # One long text reaches the tasks as a constant array.
    table = F.split(F.lit(words), " ").cast("array<bigint>")
    return lambda key: let(hashed(key), lambda h: F.get(table, word(h)).bitwiseAND(bits(h)) == bits(h))

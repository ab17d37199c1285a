"""Phrases of words that come together far more often than by chance.

Occurrence relations are mined length by length: every frequent phrase has a stored,
sorted list of the places where it begins. Two phrases of equal length that begin at
neighbouring places overlap in all but one word, so joining the list with itself by
neighbouring place gives all phrases that are one word longer. They are counted in
groups, and only places of frequent ones go into the next list.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.staging import remove_passing, stored

#: Texts are cut into words in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 8 << 20
#: Tasks know the frequent words and pairs by their marks in a table of this many bits (8 MB), whatever their number.
MARKS = 1 << 26
#: A table of frequent phrases goes to every task if it has at most this many rows (about 50 MB).
BROADCAST_ROWS = 1_000_000
#: Part of the ranking happens in this many groups, so that no task sorts a whole language.
RANK_GROUPS = 64
#: Ends of a piece and tabs become a break and a blank; A to Z become lower case. Byte 255 occurs in no text.
BREAK = b"\xff"
PLAIN = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed_percent: int = 100, first: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``first`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``.,;:!?`` and line breaks into pieces, those at blanks and tabs into words; A to Z count as
    lower case. ``a`` is how often a phrase of 2 to ``longest`` words occurs within pieces (at least ``least``
    times), ``n`` the number of words of its language. A cut into two parts with ``l`` and ``r`` occurrences scores
    ``floor(1000 * a * n / (l * r))``; the cut with the lowest score counts, of equal ones the one with the shortest
    first part. A phrase is left out if it lies inside a longer one that occurs at least ``absorbed_percent``
    percent as often. Equal scores are ranked by ``a``, then by the bytes of the phrase.

    A null text counts as empty, a null language as ``und``. Repeated rows count each time, texts may have any
    length, and an empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    passing: list[str] = []
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    words = stored(texts.mapInArrow(_counted_words(GROUP_BYTES), "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrase-words", passing)
    seed = _seed_without_clashes(words, least)
    frequent = [stored(words.where(F.col("n") >= least)
                       .select(_word_id(seed).alias("id"), "lang", F.col("word").alias("phrase"),
                               F.col("word").alias("last"), F.col("n").alias("a")), "phrases-1", passing)]
    # The words as they stand in the texts are the first list; their pairs come straight from there.
    known_words = _marked(frequent[0], F.col("id"))
    neighbours = lambda known_pairs: texts.mapInArrow(_neighbours(seed, GROUP_BYTES, known_words, known_pairs), "place long, left long, right long")
    pairs = neighbours(None)
    for length in range(2, longest + 1):
        heads = frequent[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"))
        tails = frequent[-1].select(F.col("id").alias("right"), "last")
        groups = pairs.groupBy("left", "right").agg(F.count("*").alias("a")).where(F.col("a") >= least)
        phrases = stored(groups.join(heads, "left").join(tails, "right")
                         .select(F.monotonically_increasing_id().alias("id"), "lang",
                                 F.concat_ws(" ", "head", "last").alias("phrase"), "last", "a", "left", "right"),
                         f"phrases-{length}", passing)
        frequent.append(phrases)
        if length < longest:
            if length == 2:
                pairs = neighbours(_marked(phrases, _pair_mark(F.col("left"), F.col("right"), F.shiftrightunsigned)))
            groups = phrases.select("left", "right", "id")
            groups = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups
            places = stored(pairs.join(groups, ["left", "right"]).select("place", "id")
                            .sortWithinPartitions("place"), f"phrase-places-{length}", passing)
            following = places.select((F.col("place") - 1).alias("place"), F.col("id").alias("right"))
            pairs = stored(places.withColumnRenamed("id", "left").join(following.hint("merge"), "place"),
                           f"phrase-pairs-{length}", passing)

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = stored(_ranked(frequent, totals, absorbed_percent, first), "phrases-ranked")
    remove_passing(docs.sparkSession, passing)
    return ranked


def _word_lists(batches: Iterator[pa.RecordBatch], group_bytes: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a batch, a language after the other, in lists that go on from each other; pieces start with a ``BREAK``."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
            texts[lang].append(text)
        for lang, some in texts.items():
            joined = b"\n".join([b"", *some]).translate(PLAIN).replace(BREAK, b" " + BREAK + b" ")
            start = 0
            while start < len(joined):
                end = joined.find(b" ", start + group_bytes)
                end = len(joined) if end < 0 else end
                yield lang, joined[start:end].split()
                start = end


def _counted_words(group_bytes: int):
    """How often each word occurs in each group of texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _word_lists(batches, group_bytes):
            found = pa.array(words, pa.binary()).value_counts()
            found = found.filter(pc.not_equal(found.field("values"), BREAK))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field("values").cast(pa.string()),
                                              found.field("counts")], ["lang", "word", "n"])

    return counts


def _marked(table: DataFrame, number: Column) -> Broadcast:
    """A bit table for the tasks in which every ``number`` has its bit set; others may share it."""
    mark = number.bitwiseAND(MARKS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), mark.bitwiseAND(63).cast("int"))
    rows = table.groupBy(F.shiftright(mark, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(MARKS >> 6, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table.sparkSession.sparkContext.broadcast(bits)


def _is_marked(bits: np.ndarray, number: np.ndarray) -> np.ndarray:
    mark = number & np.uint64(64 * len(bits) - 1)
    return (bits[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_mark(left, right, shifted):
    """A number for two word ids, from columns or arrays alike."""
    return left.bitwiseXOR(shifted(right, 9)) if isinstance(left, Column) else left ^ shifted(right, np.uint64(9))


def _neighbours(seed: int, group_bytes: int, known_words: Broadcast, known_pairs: Broadcast | None):
    """Pairs of neighbours in a piece: the first word's place and id, and the next one's id. Places of neighbours differ by 1.

    Pairs that the tables of marks show to be rare are left out.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, last_is_word = TaskContext.get().partitionId() << 40, np.zeros(1, np.uint64), np.zeros(1, bool)
        for lang, words in _word_lists(batches, group_bytes):
            coded = pa.array(words, pa.binary()).dictionary_encode()
            different = coded.dictionary.to_pylist()
            prefix = f"{seed} {lang} ".encode()
            ids = np.array([xxhash.xxh64_intdigest(prefix + word, 42) for word in different], np.uint64)
            codes = coded.indices.to_numpy()
            frequent = _is_marked(known_words.value, ids) & np.array([word != BREAK for word in different], bool)
            ids, is_word = np.concatenate([last, ids[codes]]), np.concatenate([last_is_word, frequent[codes]])
            at = np.flatnonzero(is_word[:-1] & is_word[1:])
            if known_pairs is not None:
                at = at[_is_marked(known_pairs.value, _pair_mark(ids[at], ids[at + 1], np.right_shift))]
            yield pa.RecordBatch.from_arrays([pa.array(at + place), pa.array(ids[at].view(np.int64)),
                                              pa.array(ids[at + 1].view(np.int64))], ["place", "left", "right"])
            place, last, last_is_word = place + len(codes), ids[-1:], is_word[-1:]

    return pairs


def _word_id(seed: int) -> Column:
    """The same 64-bit id of a word of a language as the tasks in Python give it."""
    return F.xxhash64(F.concat_ws(" ", F.lit(str(seed)), "lang", "word"))


def _seed_without_clashes(words: DataFrame, least: int) -> int:
    """A seed with which no frequent word shares its id with another word."""
    for seed in itertools.count():
        shared = words.groupBy(_word_id(seed)).agg(F.count("*").alias("words"), F.max("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            return seed


def _ranked(frequent: list[DataFrame], totals: DataFrame, absorbed_percent: int, first: int) -> DataFrame:
    """The best phrases of each language from the tables of frequent phrases, shortest first."""
    kept = []
    for table, longer in zip(frequent[1:], [*frequent[2:], None]):
        if longer is not None:
            # A longer phrase that is frequent enough also has a part one word longer than this one that is.
            absorbing = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("outer"))
            table = (table.join(absorbing.groupBy("id").agg(F.max("outer").alias("outer")), "id", "left")
                     .where(F.col("outer").isNull() | (100 * F.col("outer") < absorbed_percent * F.col("a"))))
        kept.append(table.select("lang", "phrase", "a"))
    counts = reduce(DataFrame.union, (t.select("lang", "phrase", "a") for t in frequent))
    cuts = (reduce(DataFrame.union, kept).withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring(phrase, length(head) + 2)")))
    # Products may need more than 64 bits.
    score = F.expr("""CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))
                      div (CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0)))""")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
              .join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= first)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

"""Quality rules whose strictness is set by labelled holdouts, with a guaranteed limit on false rejections.

Four measures of a text (symbols, capitals, repeated lines, repeated passages)
share one ladder of cutoffs from loose to strict. In each stratum (language),
levels are tested from loose to strict: a level is safe if so few documents
labelled good would fail it that an exact binomial test rules out a false
rejection rate above the limit. The first level that fails ends the sequence,
so only the number of strata needs a correction for multiple tests. A stratum
with too few labels gets no cutoff and rejects nothing beyond the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.staging import let, stored
from vigil.llm.words import word_list

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Loosest and strictest cutoff of each measure; the levels between follow a geometric ladder.
LADDER = {"symbol_share": (0.30, 0.003), "capital_share": (0.60, 0.08),
          "dup_line_share": (0.90, 0.20), "repeat_share": (0.30, 0.10)}
LEVELS = 12


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang") -> DataFrame:
    """``id, stratum`` and the counts that the rules rest on, for every row.

    Windows of eight words are compared by a 64-bit hash within one text. A null text
    has no words and counts 0 throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    squeezed = F.length(F.translate(text, " \t\n\x0b\f\r", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    return (docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                        squeezed.cast("long").alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
                        .alias("lines"),
                        let(word_list(text), lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated")))
                        .alias("words"))
            .select("id", "stratum", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
                    "n_capitals", F.col("lines.n").cast("long").alias("n_lines"),
                    (F.col("lines.n") - F.col("lines.kinds")).cast("long").alias("n_dup_lines"),
                    F.col("words.repeated").cast("long").alias("n_repeat_words")))


def _repeated(words: Column) -> Column:
    """How many words lie in windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(marked, lambda m: F.filter(m, lambda x, k: F.coalesce(
            (x["h"] == F.get(m, k - 1)["h"]) | (x["h"] == F.get(m, k + 1)["h"]),
            x["h"] == F.get(m, k - 1)["h"], x["h"] == F.get(m, k + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    repeated = let(hashed, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def first_failed_level(row: dict[str, Column]) -> Column:
    """The loosest level of the ladder that a text fails; ``LEVELS`` if it passes all."""

    def failed(name: str) -> Column:
        loose, strict = LADDER[name]
        cutoffs = F.array(*[F.lit(loose * (strict / loose) ** (k / (LEVELS - 1))) for k in range(LEVELS)])
        return F.size(F.filter(cutoffs, lambda c: c >= row[name]))

    return F.least(*[failed(name) for name in LADDER])


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for n trials at ``rate``, summed exactly in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log(F.lit(1 - rate))
    zero = F.struct(first.cast("double").alias("term"), first.cast("double").alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, a["sum"]), F.least(term, a["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, zero, add)["sum"])


def safe_levels(good: DataFrame, max_risk: float, error: float) -> DataFrame:
    """``stratum, safe_level`` from ``stratum, failed_level`` of documents known to be good.

    With probability ``1 - error``, no stratum's safe level rejects more than ``max_risk``
    of its good documents. Strata without a safe level are left out.
    """
    counts = good.groupBy("stratum", "failed_level").agg(F.count("*").alias("n"))
    strata = Window.partitionBy("stratum")
    ladder = (counts.groupBy("stratum").agg(F.sum("n").alias("n"))
              .withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0))))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")))
    rejected = (ladder.alias("l").join(counts.alias("c"), F.expr("l.stratum <=> c.stratum AND failed_level <= level"), "left")
                .groupBy("l.stratum", "l.n", "strata", "level").agg(F.coalesce(F.sum("c.n"), F.lit(0)).alias("k")))
    # Beyond n * max_risk rejections the test cannot pass, so the sum is never longer than that.
    fails = F.when(F.col("k") >= F.col("n") * max_risk, True).otherwise(
        binomial_tail(F.col("k"), F.col("n"), max_risk) > error / F.col("strata"))
    return (rejected.withColumn("first_unsafe", F.min(F.when(fails, F.col("level"))).over(strata))
            .groupBy("stratum").agg((F.coalesce(F.min("first_unsafe"), F.lit(LEVELS)) - 1).alias("safe_level"))
            .where("safe_level >= 0"))


def judge(docs: DataFrame, labels: DataFrame, max_risk: float = 0.05, error: float = 0.1,
          id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``labels`` holds ``id, quality``; rows with quality 1 are the holdout of good documents.
    The base rules reject texts under 20 words and texts with over 30 % repeated words; the
    safe level of the text's stratum rejects more. Null texts fail the base rules. A null
    stratum is a stratum of its own. Repeated rows are judged alike, and each counts.
    """
    measures = stored(text_measures(docs, id_col, text_col, stratum_col), "risk-rule-measures")
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    level = first_failed_level({"symbol_share": share("n_symbols", "word_chars"),
                                "capital_share": share("n_capitals", "word_chars"),
                                "dup_line_share": share("n_dup_lines", "n_lines"),
                                "repeat_share": share("n_repeat_words", "n_words")})
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = measures.withColumn("base_failed", base).withColumn("failed_level", level)

    known = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    limits = safe_levels(rated.where("NOT base_failed").join(known, "id", "left_semi"), max_risk, error)
    limits = limits.select(F.col("stratum").alias("of"), "safe_level")
    return (rated.join(limits, F.expr("stratum <=> of"), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failed_level") > F.coalesce("safe_level", F.lit(-1))))
            .withColumnRenamed("id", id_col).drop("stratum", "of"))

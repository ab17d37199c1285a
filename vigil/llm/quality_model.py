"""A quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text is ever taken as bad. The loss of calling
unlabelled texts bad, minus the share of it that good texts among them cause,
estimates the loss on bad texts. That estimate is kept from going negative, which
is where such a model would start to overfit. The share of good texts comes from
the reviewed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.risk_rules import text_measures
from vigil.llm.staging import stored

#: About this many labelled good texts train the model, or all if there are fewer. Unlabelled texts all count.
SAMPLE_ROWS = 20_000
#: At most this many passes over the unlabelled texts, each trying these lengths of a step.
STEPS, STEP_LENGTHS = 15, (1.0, 0.5, 0.2, 0.05)
#: Keeps weights of features that nearly all texts share from growing without end.
RIDGE = 1e-3


def features(row_share: dict[str, tuple[str, str]] | None = None) -> list[Column]:
    """What the model sees of a text: shares of its counts, spread out near zero."""
    shares = row_share or {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
                           "repeats": ("n_repeat_words", "n_words"), "dup_lines": ("n_dup_lines", "n_lines")}
    spread = [F.log1p(20 * F.col(part) / F.greatest(F.col(whole), F.lit(1))).alias(name)
              for name, (part, whole) in shares.items()]
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return spread + [F.log1p(F.greatest(length - 5.5, F.lit(0.0))).alias("long_words"),
                     F.log1p(F.greatest(5.0 - length, F.lit(0.0))).alias("short_words"),
                     F.exp(-F.col("n_words") / 10.0).alias("brevity")]


class Sums(NamedTuple):
    """For each of some weight vectors: the mean loss of calling unlabelled texts bad, and its first and second derivatives."""

    loss: np.ndarray
    slope: np.ndarray
    curve: np.ndarray


def bad_loss_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sums behind ``Sums`` over the rows of ``x``: per weight vector the loss, then both derivatives in one row."""
    z = np.einsum("ni,ki->kn", x, weights)
    p = 1 / (1 + np.exp(-z))
    slope = np.einsum("kn,ni->ki", p, x)
    curve = np.einsum("kn,ni,nj->kij", p * (1 - p), x, x)
    return np.column_stack([np.logaddexp(0, z).sum(axis=1), slope, curve.reshape(len(weights), -1)])


def means(sums: np.ndarray, n: int) -> Sums:
    dims = int(np.sqrt(sums.shape[1]))
    return Sums(sums[:, 0] / n, sums[:, 1:dims + 1] / n, sums[:, dims + 1:].reshape(-1, dims, dims) / n)


def fit(good: np.ndarray, unlabelled: Callable[[np.ndarray], Sums], good_share: float) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk under the logistic loss, by Newton's method.

    ``unlabelled`` gives the sums over all unlabelled texts for a few weight vectors at once: several lengths of a
    step are tried together, and only those count that keep the estimated loss on bad texts from going negative.
    """
    weights, least = np.zeros(good.shape[1]), np.inf
    tried = weights[None]
    for _ in range(STEPS):
        found = unlabelled(tried)
        z = np.einsum("ni,ki->kn", good, tried)
        on_bad = found.loss - good_share * np.logaddexp(0, z).mean(axis=1)
        risk = good_share * np.logaddexp(0, -z).mean(axis=1) + on_bad + RIDGE / 2 * (tried**2).sum(axis=1)
        best = int(np.argmin(np.where(on_bad >= 0, risk, np.inf)))
        if on_bad[best] < 0 or risk[best] > least - 1e-7:
            break
        weights, least = tried[best], risk[best]
        slope = found.slope[best] - good_share * good.mean(axis=0) + RIDGE * weights
        direction = _solve(found.curve[best] + RIDGE * np.eye(len(weights)), slope)
        tried = weights - np.outer(STEP_LENGTHS, direction)
    return weights


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a small positive definite system. Linear-algebra threads do not survive a forked process."""
    rows = np.column_stack([matrix, right])
    for k in range(len(rows)):
        rows[k] /= rows[k, k]
        others = np.arange(len(rows)) != k
        rows[others] -= np.outer(rows[others, k], rows[k])
    return rows[:, -1]


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                  text_col: str = "text", carried: Column | None = None) -> DataFrame:
    """``id, held_out, score`` for every row of ``docs``; the score rises with the chance of being good.

    ``labels`` holds ``id, quality``: 1 is good. Rows where ``held_out`` (over the column ``id``) is true
    never train the model. All others count as unlabelled texts, a hash of the id chooses about ``SAMPLE_ROWS`` good ones.
    A null text is scored as an empty one; null ids are scored and never train. Without labelled good
    rows every score is 0.5. ``carried`` is a column over ``docs`` that comes back with each row.
    """
    extra = F.lit(None).cast("string") if carried is None else carried
    measured = stored(text_measures(docs.withColumn("_carried", extra), id_col, text_col, "_carried"), "quality-measures")
    rows = measured.select("id", F.col("stratum").alias("carried"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.array(*features()).alias("x"))
    train = rows.where("NOT held_out AND id IS NOT NULL")
    known = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("id"), "quality").dropDuplicates(["id"])
    reviewed = train.join(known, "id")
    good_share = reviewed.agg(F.avg("quality")).first()[0]
    weights = np.zeros(len(features()) + 1)
    if good_share:
        n = train.count()
        weights = fit(_with_bias(_sample(reviewed.where("quality = 1"))), lambda tried: means(_summed(train, tried), n), float(good_share))
    total = sum((F.col("x")[k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return rows.select(F.col("id").alias(id_col), "held_out", (1 / (1 + F.exp(-total))).alias("score"),
                       *([] if carried is None else ["carried"]))


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _summed(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``bad_loss_sums`` over the features of all rows: each task adds up its own first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                total = total + bad_loss_sums(_with_bias(x), weights)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["k", "part"])

    added = rows.select("x").mapInArrow(partial, "k int, part double").groupBy("k").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sorted(added.collect())]).reshape(len(weights), -1)


def _sample(rows: DataFrame) -> np.ndarray:
    """The features of about ``SAMPLE_ROWS`` rows, the same ones in each run."""
    rows = rows.select("x", F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)).alias("draw"))
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    return np.array([r["x"] for r in rows.where(F.col("draw") < int(share * (1 << 30))).collect()])

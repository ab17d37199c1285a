"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a share of all words by weight, at most a few times its own
size. Its documents form a stream in a fixed pseudo-random order, repeated
where the share exceeds the source. The source's schedule says how fast that
stream is consumed as training proceeds; inverting its integral turns a
document's place in the stream into a training position between 0 and 1.
Sorting all sources by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of a source's stream, so that no task orders or sums a whole source.
STREAM_BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``source, source_size, turn, target`` from ``source, source_size``, one row a source.

    Sources in code-point order, null last, take the weights in turn. A source that
    would exceed ``max_repeats`` times its size stops there; what is over goes to the
    others by weight. ``turn`` is the index of the source's weight.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # In order of room per weight, the rate rises while sources hit their limit and falls after: its peak holds.
    return (sizes.withColumn("turn", turn)
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), "turn"))
            .withColumn("most", F.col("source_size") * float(max_repeats))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("rate", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", "turn",
                    F.least("most", F.col("rate") * F.col("weight")).alias("target")))


def training_position(share: Column, pace: Column) -> Column:
    """When a source has used up ``share`` (0 to 1) of its words, as a part of the whole training.

    ``pace`` is the source's schedule: relative speeds at evenly spaced times, linear in between.
    """
    parts = F.size(pace) - 1
    area = F.transform(F.sequence(F.lit(1), parts), lambda k: (F.get(pace, k - 1) + F.get(pace, k)) / 2)
    used = F.transform(F.sequence(F.lit(0), parts),
                       lambda k: F.aggregate(F.slice(area, 1, k), F.lit(0.0), lambda a, x: a + x))
    due = share * F.get(used, parts)
    k = F.least(F.size(F.filter(used, lambda u: u <= due)), parts) - 1
    start, slope, rest = F.get(pace, k), F.get(pace, k + 1) - F.get(pace, k), due - F.get(used, k)
    root = F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0)))
    within = F.when(rest > 0, 2 * rest / (start + root)).otherwise(0.0)
    return (k + within) / parts


def mix(docs: DataFrame, size: Column, weights: Sequence[float], schedules: Sequence[Sequence[float]],
        max_repeats: int = 3, id_col: str = "doc_id", source_col: str = "source",
        carried: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``doc, size, source_size, target, taken, positions``.

    ``doc`` is a struct of the ``carried`` columns (all by default), so no name can clash.
    ``size`` measures a document; ``schedules`` has a pace for each weight. ``taken`` says how
    much of the document the mix uses, repeats counted; a source's last document may be used in
    part, so its sum is the rounded target. ``positions`` has the training position of each use.

    A null source is a source of its own. Documents of size 0 are never used. Repeated rows are
    separate documents. An empty table gives no rows. The order within a source depends on ids
    and sizes only, so reruns agree.
    """
    columns = F.struct(*[F.col(c) for c in (docs.columns if carried is None else carried)])
    order = F.xxhash64(F.col(id_col), F.lit("stream"))
    rows = docs.select(columns.alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       size.cast("long").alias("size"), order.alias("order"),
                       F.pmod(order, F.lit(STREAM_BUCKETS)).cast("int").alias("bucket"))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
              .select(F.col("b.source").alias("of"), F.col("bucket").alias("at"), "bucket_start",
                      "source_size", "turn", "target"))

    within = (Window.partitionBy("source", "bucket").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    goal = F.round("target").cast("long")
    uses = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                       lambda k: F.struct((k * F.col("source_size") + F.col("start")).alias("at")))
    amount = lambda use: F.greatest(F.least(F.col("goal") - use["at"], F.col("size")), F.lit(0))
    pace = F.get(F.array(*[F.array(*[F.lit(float(p)) for p in s]) for s in schedules]), "turn")
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, F.expr("source <=> of AND bucket = at"))
            .withColumn("start", F.col("bucket_start") + F.col("ahead")).withColumn("goal", goal)
            .withColumn("uses", F.filter(uses, lambda use: amount(use) > 0)).withColumn("pace", pace)
            .select("doc", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda a, use: a + amount(use)).alias("taken"),
                    F.transform("uses", lambda use: training_position(use["at"] / F.col("goal"), F.col("pace")))
                    .alias("positions")))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents as training meets them: one row per use, range-sorted by position.

    Texts stay whole, also the one that ends its source's share: a source may exceed its
    target by less than that document.
    """
    uses = mixed.select("doc", F.explode("positions").alias("position"))
    return uses.orderBy("position").select("doc.*")

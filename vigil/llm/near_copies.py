"""Texts that share most of their word shingles, found by the chosen-path method.

Each distinct set of five-word shingles gets a row of min-hashes, where two sets
agree in any column with a chance equal to their Jaccard similarity. The root of a
tree splits all sets by a few columns, one for each repeated run; a bucket that is
still large is split again by two more columns, so sets that merely share a common
passage part soon. Buckets are compared by brute force on the true shingle sets: small
ones at once, and large ones whose sets agree too much to be split in blocks.

Links join texts into classes. How many links a text has is counted inside its class,
block by block, so pairs are never written out. Equal texts are one set with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.hashing import BASES, hashed_words, mixed, window_hashes
from vigil.llm.staging import location, remove_passing, stored
from vigil.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Columns that split the root. A pair at similarity 0.8 is missed by all with a chance of 0.2 ** 7, about 1 in 80,000.
RUNS = 7
COLUMNS = 24
#: A bucket where this share of the sets agrees in a fresh column holds near-copies mostly; splitting it would only repeat them.
ALIKE = 0.7
#: Larger buckets are split again, at most LEVELS times; what is left is compared in blocks of this size.
BUCKET_SETS = 1000
LEVELS = 4
#: Shared shingles that are compared at a time.
SLICE = 1 << 15


def near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id, n_links, kept, file, row`` for every row of ``docs``, which must be read from files.

    ``class_id`` is the least id of the texts linked directly or through others; ``n_links`` counts the
    other rows whose similarity is at least ``similarity``. A text of fewer than five words has one shingle,
    all its words; texts without words (and null ones) link to nothing. Repeated rows link to each other.
    One row of each class is ``kept``: the one with the least id, and of equal ids the first by location.
    ``file, row`` is the ``location``, which tells rows with equal or null ids apart.
    """
    texts = docs.select(*location(), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures, f"file long, row long, id {kind}, node binary, minhashes array<long>"),
                    "near-copy-signatures")
    one = F.min(F.struct("file", "row"))
    nodes = (signed.where("node IS NOT NULL").groupBy("node")
             .agg(F.count("*").alias("copies"), one.alias("place"), F.first("minhashes").alias("minhashes")))
    nodes = stored(nodes, "near-copy-sets")

    passing: list[str] = []
    buckets = _chosen_paths(nodes, passing)
    chosen = (buckets.select("node").distinct().join(nodes.select("node", "copies", "place.*"), "node"))
    sets = stored(texts.select("file", "row", "text").join(chosen, ["file", "row"])
                  .mapInArrow(_shingle_sets, "node binary, copies long, shingles binary"), "near-copy-shingles", passing)
    found = stored(_compare(buckets, sets, similarity, count=False).distinct(), "near-copy-hubs", passing)
    classes = connected_components(found.select("node"), found.select("node", F.col("least").alias("via")))
    links = _compare(classes.select(F.col("component").alias("bucket"), "node"), sets, similarity, count=True)
    links = stored(links.groupBy("node").agg(F.sum("links").alias("links")), "near-copy-links")
    remove_passing(docs.sparkSession, passing)

    linked = signed.join(nodes.select("node", "copies"), "node", "left").join(classes, "node", "left").join(links, "node", "left")
    named = linked.withColumn("component", F.coalesce("component", "node"))
    least = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "file", "row"))
    keepers = named.where("component IS NOT NULL").groupBy("component").agg(least.alias("keeper"))
    kept = (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))
    return (named.join(keepers, "component", "left")
            .select(F.col("id").alias(id_col), F.coalesce("keeper.id", "id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce(kept, F.lit(True)).alias("kept"), "file", "row"))


def _shingles(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text that has words."""
    for words in hashed_words(batch["text"]):
        sizes = np.diff(words.bounds)
        counts = np.maximum(sizes - SHINGLE_WORDS + 1, 0)
        ends = np.cumsum(counts)
        starts = np.arange(ends[-1]) + np.repeat(words.bounds[:-1] - (ends - counts), counts)
        hashes = window_hashes(words.hashes, starts, SHINGLE_WORDS)
        for k in np.flatnonzero(sizes):
            if counts[k]:
                yield words.first + int(k), np.unique(hashes[ends[k] - counts[k]:ends[k]])
            else:
                yield words.first + int(k), window_hashes(words.hashes, words.bounds[k:k + 1], int(sizes[k]))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set digest and min-hashes."""
    salts = mixed(np.arange(1, COLUMNS + 1, dtype=np.uint64) * np.uint64(BASES[0]))
    for batch in batches:
        nodes: list[bytes | None] = [None] * batch.num_rows
        least: list[np.ndarray | None] = [None] * batch.num_rows
        for row, found in _shingles(batch):
            digest = np.array([found.sum(), (mixed(found + np.uint64(1))).sum()], np.uint64)
            nodes[row] = digest.tobytes()
            least[row] = np.array([((found ^ s) * np.uint64(BASES[1])).min() for s in salts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["file"], batch["row"], batch["id"], pa.array(nodes, pa.binary()), pa.array(least, pa.list_(pa.int64()))],
            ["file", "row", "id", "node", "minhashes"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chosen text's shingles, as sorted 32-bit digests."""
    for batch in batches:
        rows, sets = [], []
        for row, found in _shingles(batch):
            rows.append(row)
            sets.append(np.unique((found >> np.uint64(32)).astype(np.uint32)).tobytes())
        yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(rows, pa.int64())),
                                          batch["copies"].take(pa.array(rows, pa.int64())), pa.array(sets, pa.binary())],
                                         ["node", "copies", "shingles"])


def _chosen_paths(nodes: DataFrame, passing: list[str]) -> DataFrame:
    """``bucket, node``: buckets of two sets or more to compare; equal buckets once."""
    column = lambda c: F.get("minhashes", c)
    paths = nodes.select("node", "minhashes", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run"))
    paths = paths.select(F.xxhash64("run", column(F.col("run"))).alias("bucket"), "node", "minhashes")
    done = None
    for level in range(LEVELS + 1):
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("content"))
        first = sizes.where("n > 1").groupBy("content", "n").agg(F.min("bucket").alias("bucket"))
        split = stored(paths.join(first.select("bucket", "n"), "bucket"), "near-copy-paths", passing)
        large = split.where(F.col("n") > BUCKET_SETS)
        last = level == LEVELS or large.isEmpty()
        if not last:
            # Each level has columns of its own; the bucket's hash picks two, so all its sets go by the same ones.
            fresh = (COLUMNS - RUNS) // LEVELS
            picked = lambda branch: F.lit(RUNS + level * fresh) + F.pmod(F.pmod("bucket", F.lit(fresh)) + branch, F.lit(fresh)).cast("int")
            alike = (large.groupBy("bucket", "n", column(picked(F.lit(1))).alias("value")).agg(F.count("*").alias("same"))
                     .where(F.col("same") >= ALIKE * F.col("n")).select("bucket"))
            large = large.join(alike, "bucket", "left_anti")
            split = split.where(F.col("n") <= BUCKET_SETS).unionByName(split.join(alike, "bucket", "left_semi"))
        whole = split.select("bucket", "node")
        done = whole if done is None else done.unionByName(whole)
        if last:
            break
        paths = (large.select("bucket", "node", "minhashes", F.explode(F.array(F.lit(1), F.lit(2))).alias("branch"))
                 .select(F.xxhash64("bucket", "branch", column(picked(F.col("branch")))).alias("bucket"), "node", "minhashes"))
    return done.distinct()


def _compare(buckets: DataFrame, sets: DataFrame, similarity: float, count: bool) -> DataFrame:
    """Compare the sets of each bucket, pairs of blocks at a time.

    Gives ``node, links`` if ``count``, else ``node, least``: the least set that the node is linked to there,
    directly or through others. Buckets of one class mostly agree on it, so few such rows differ.
    """
    sizes = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (buckets.join(sizes, "bucket").withColumn("block", block)
             .select("node", "bucket", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("node", "block", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                     (F.col("block") == F.col("other")).alias("within")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            similar = _similar([np.frombuffer(s, np.uint32) for s in rows["shingles"].to_pylist()], similarity)
            block = rows["block"].to_numpy()
            if not rows["within"][0].as_py():
                similar &= block[:, None] != block[None, :]
            np.fill_diagonal(similar, False)
            linked = pa.array(np.flatnonzero(similar.any(axis=1)))
            if count:
                values = pa.array((similar * rows["copies"].to_numpy()[None, :]).sum(axis=1).astype(np.int64))
            else:
                values = rows["node"].take(pa.array(_least_linked(similar)))
            yield pa.RecordBatch.from_arrays([rows["node"].take(linked), values.take(linked)], ["node", name])

    name = "links" if count else "least"
    return (tasks.join(sets, "node").repartition("task").sortWithinPartitions("task", "node")
            .select("task", "node", "block", "within", "copies", "shingles")
            .mapInArrow(compared, f"node binary, {name} {'long' if count else 'binary'}"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each task, which follow each other but may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        tasks = batch["task"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and tasks[start] != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tasks[start]
    if held:
        yield pa.concat_batches(held)


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity, from one bit a set and shared shingle."""
    sizes = np.array([len(s) for s in sets])
    _, group, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(counts > 1) - 1)[group]
    owner = np.repeat(np.arange(len(sets)), sizes)
    column, owner = column[counts[group] > 1], owner[counts[group] > 1]
    both = np.zeros((len(sets), len(sets)), np.int32)
    for first in range(0, int(column.max(initial=-1)) + 1, SLICE):
        here = (column >= first) & (column < first + SLICE)
        bits = np.zeros((len(sets), min(SLICE, (int(column.max()) - first) // 64 * 64 + 64)), bool)
        bits[owner[here], column[here] - first] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(len(sets)):
            both[k] += np.bitwise_count(packed & packed[k]).sum(axis=1, dtype=np.int32)
    return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-9


def _least_linked(similar: np.ndarray) -> np.ndarray:
    """For each set, the least index among all that it is linked to, directly or through others."""
    label = np.arange(len(similar))
    while True:
        new = np.minimum(label, np.where(similar, label[None, :], len(label)).min(axis=1))
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new

"""Long passages that occur more than once, found by recompressing the text.

Recompression shortens a text in rounds: pairs of equal words get one name, then
neighbours get one name where a coin tossed by name says "left" for the first and
"right" for the second. Names are 64-bit digests of what they stand for, so they
are global: equal passages receive equal names everywhere, except near their edges.
Each window of words therefore agrees with its repeats on the names in its middle.
The least of those names is the window's anchor. Anchors that occur once in the
corpus rule out nearly all text; the windows around the others are compared whole,
by 96-bit digests.

A key seen twice in one group of texts is settled there and sends a single record
on, so a passage in a third of all documents is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.hashing import BASES, hashed_words, mixed, window_hashes

#: Two rounds of pairs over word doubles: a name spans at most this many words.
LONGEST_NAME = 8
#: Words at either edge of a window whose names may depend on text outside it.
LOOSE_EDGE = 10
SHORTEST_WINDOW = 2 * LOOSE_EDGE + 5


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept`` for every row of ``docs``, which must be read from files.

    A window is ``window`` consecutive words of a text, at least ``SHORTEST_WINDOW``. Every word of a
    window whose words also start at another place goes, at all places, within one text too. ``kept`` has
    the other words, unchanged, joined by single spaces. A null text has no words. Repeated rows repeat
    each other and lose all windows. Null ids are kept.
    """
    if window < SHORTEST_WINDOW:
        raise ValueError(f"a window needs at least {SHORTEST_WINDOW} words")
    texts = docs.select(F.xxhash64("_metadata.file_path").alias("file"),
                        F.coalesce("_metadata.row_index", F.lit(-1)).alias("row"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                places = np.unique(_anchors(words.hashes, words.bounds, window)[1])
                before = LOOSE_EDGE - LONGEST_NAME + 1  # all windows of an anchor hold these words around it
                keys = window_hashes(words.hashes, places - before, before + LOOSE_EDGE + 1)
                yield _settled(batch, words.first, words.bounds, places, keys, np.zeros_like(keys))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                starts, places = _anchors(words.hashes, words.bounds, window)
                lists = batch["places"].slice(words.first, len(words.bounds) - 1)
                sizes = np.diff(lists.offsets.to_numpy())
                shared = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], sizes)
                starts = starts[np.isin(places, shared)]
                yield _settled(batch, words.first, words.bounds, starts, window_hashes(words.hashes, starts, window),
                               window_hashes(words.hashes, starts, window, BASES[1]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for text, places in zip(part["text"].to_pylist(), part["places"]):
                    words = (text or "").encode().split()
                    kept = words
                    if places.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        starts = places.values.to_numpy()
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + window, -1)
                        kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.string())], ["id", "n_words", "n_removed", "kept"])

    shape = "file long, row long, key long, tail long"
    shared = _places(texts.select("file", "row", "text").mapInArrow(anchors, shape))
    repeated = _places(texts.join(shared, ["file", "row"]).mapInArrow(windows, shape))
    kind = docs.schema[id_col].dataType.simpleString()
    return (texts.join(repeated, ["file", "row"], "left")
            .mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))


def _places(keys: DataFrame) -> DataFrame:
    """``file, row, places``: where keys lie that occur more than once.

    A record's tail holds 32 more bits of the key, the place, and whether the key is known to repeat.
    """
    alike = Window.partitionBy("key", "more")
    place = F.expr("CAST(shiftright(tail & 4294967295, 1) AS int)")
    return (keys.repartition("key").withColumn("more", F.shiftright("tail", 32))
            .withColumn("n", F.count("*").over(alike)).where("tail & 1 = 1 OR n > 1")
            .groupBy("file", "row").agg(F.collect_list(place).alias("places")))


def _settled(batch: pa.RecordBatch, first: int, bounds: np.ndarray, places: np.ndarray,
             keys: np.ndarray, keys2: np.ndarray) -> pa.RecordBatch:
    """Records of keys and their places; those that repeat here are sure, and all but one get a key of their own."""
    _, leader, group, counts = np.unique(keys ^ (keys2 >> np.uint64(32)), return_index=True, return_inverse=True,
                                         return_counts=True)
    sure = counts[group] > 1
    own = sure & (leader[group] != np.arange(len(keys)))
    text = np.searchsorted(bounds, places, "right") - 1
    row = batch["row"].to_numpy()[first + text]
    alone = mixed(row.astype(np.uint64) * np.uint64(BASES[0]) + places.astype(np.uint64))
    tail = keys2 & np.uint64(0xFFFFFFFF00000000) | ((places - bounds[text]) * 2 + sure).astype(np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(batch["file"].to_numpy()[first + text]), pa.array(row),
         pa.array(np.where(own, alone, keys).view(np.int64)), pa.array(tail.view(np.int64))],
        ["file", "row", "key", "tail"])


def _merged(names: np.ndarray, starts: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give every name and its right neighbour one name where ``joins`` says so."""
    names = names.copy()
    at = np.flatnonzero(joins)
    names[at] = mixed(names[at] * np.uint64(3) + names[at + 1])
    keep = np.ones(len(names), bool)
    keep[at + 1] = False
    return names[keep], starts[keep]


def recompress(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the passages that the texts are made of, and the word at which each starts."""
    names, starts = words, np.arange(len(words))
    for step in range(3):
        if len(names) < 2:
            break
        same_text = ~np.isin(starts[1:], bounds)
        if step == 0:  # runs: a word that occurs exactly twice in a row
            equal = np.concatenate([[False], (names[1:] == names[:-1]) & same_text, [False]])
            joins = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            left = mixed(names + np.uint64(step)) & np.uint64(1) == 0
            joins = left[:-1] & ~left[1:] & same_text
        names, starts = _merged(names, starts, np.append(joins, False))
    return names, starts


def _anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's first word, and the first word of the name that anchors it."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = np.arange(total) + np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    names, starts = recompress(words, bounds)
    of_word = np.searchsorted(starts, np.arange(len(words)), "right") - 1
    # The least name of the middle; of equal names the first, whose index fills the low bits.
    order = (mixed(names) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    ranges = np.empty(2 * total, np.int64)
    ranges[::2] = of_word[windows + LOOSE_EDGE]
    ranges[1::2] = of_word[windows + window - LOOSE_EDGE - 1] + 1
    least = np.minimum.reduceat(np.append(order, np.uint64(2**64 - 1)), ranges)[::2]
    return windows, starts[(least & np.uint64(0xFFFFFFFF)).astype(np.int64)]

"""Packing tokenised documents into training sequences by cutting-stock column generation.

Documents are cut into pieces no longer than a sequence. A linear program over
the histogram of piece lengths chooses how often to use each *pattern* (the
lengths that share a sequence); new patterns are priced by a knapsack dynamic
program until none improves the plan. The rounded plan is a small table. Spark
ranks the pieces of each length and reads off each piece's sequence, so neither
documents nor pieces ever pass through the driver.

Sequences keep the order of the documents' table, which may be a curriculum: every
pattern is used evenly from first to last, pieces are ranked by their place in the
table, and sequences are numbered by the earliest piece that they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.encoding import load_encoder
from vigil.llm.staging import stored

#: Piece lengths are planned in steps of this many tokens, rounded up.
GRAIN = 8
#: Stretches of the table that share the ranking of one length, which may hold a third of all pieces.
RANK_BUCKETS = 1024
#: Each pattern is spread over this many stretches of the training.
STRETCHES = 64
#: Documents are cut finer until a plan leaves at most this share of padding.
PADDING_GOAL = 0.01

Pattern = tuple[dict[int, int], int]  # pieces of each size in a sequence; sequences that use it


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids, part, line`` of every row: its text's token ids and then ``end_id``.

    ``ids`` is binary, little-endian unsigned 32-bit. A null text counts as empty. ``part`` and
    ``line`` sort the rows as ``docs`` has them: by file name and place in the file, or by
    partition where rows do not come straight from files. A join of files must be stored first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [np.array([*i, end_id], "<u4") for i in encoder([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids]),
                     part["part"], part["line"]],
                    ["id", "n_tokens", "ids", "part", "line"])

    # Longer names follow shorter ones, so that part-100000 comes after part-99999.
    file, line = F.input_file_name(), F.monotonically_increasing_id()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), file.alias("file"),
                        F.input_file_block_start().alias("block"), line.alias("line"))
            .select("id", "text", F.struct(F.length("file").alias("digits"), "file", "block",
                                           F.shiftright("line", 33).alias("task")).alias("part"), "line"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "part")}
    return rows.mapInArrow(encode, f"id {kinds['id']}, n_tokens long, ids binary, part {kinds['part']}, line long")


def pack(tokens: DataFrame, capacity: int, carried: Callable[[Column], Column] = lambda ids: ids) -> DataFrame:
    """One row per piece: ``id, start, length, doc_tokens, carried, sequence_id, offset``.

    ``tokens`` holds the columns that ``tokenised`` gives; it is read several times and
    should be a stored table. ``start`` is the piece's place in its document, ``offset``
    its place in the sequence. ``carried`` makes the column that travels with each piece
    from the piece's ids: the ids themselves by default.

    Documents longer than a sequence are cut; shorter ones only where that is needed
    to avoid padding. ``sequence_id`` rises from 0 with the place of the documents in
    their table. Repeated rows and null ids are packed like others. An empty table
    gives no rows.
    """
    spark = tokens.sparkSession
    left = F.col("n_tokens") % capacity
    rests = {r["rest"]: r["n"] for r in tokens.where(left > 0).groupBy(left.alias("rest"))
             .agg(F.count("*").alias("n")).collect()}  # at most one row per length below the capacity
    full, n_docs = tokens.agg(F.sum(F.floor(F.col("n_tokens") / capacity)), F.count("*")).first()
    longest, patterns = plan(rests, full or 0, capacity)

    # A document's pieces: whole sequences, then its rest in steps of `longest`.
    whole = F.col("n_tokens") - left
    starts = F.concat(
        F.when(whole > 0, F.sequence(F.lit(0), whole - capacity, F.lit(capacity))).otherwise(F.array().cast("array<bigint>")),
        F.when(left > 0, F.sequence(whole, F.col("n_tokens") - 1, F.lit(longest))).otherwise(F.array().cast("array<bigint>")))
    limit = F.when(F.col("start") < whole, capacity).otherwise(longest)
    pieces = (_with_place(tokens).select("*", F.explode(starts).alias("start"))
              .withColumn("length", F.least(limit.cast("long"), F.col("n_tokens") - F.col("start"))))

    # Pieces find their sequences without their ids, which are shuffled once, at the end.
    bucket = lambda place: F.floor(place * F.lit(RANK_BUCKETS) / F.lit(max(n_docs, 1))).cast("int").alias("bucket")
    ranked = _ranked(pieces.select("place", "start", "length", F.ceil(F.col("length") / GRAIN).cast("int").alias("size"),
                                   bucket(F.col("place"))), ["size"], ["place", "start"])
    rows = spark.createDataFrame(_ranges(patterns), "size int, low long, high long, first long, copies int")
    planned = stored(ranked.join(F.broadcast(rows), "size").where("rank >= low AND rank < high")
                     .select("place", "start", "length", F.expr("first + (rank - low) DIV copies").alias("planned")),
                     "packing-places")
    earliest = planned.groupBy("planned").agg(F.min(F.struct("place", "start")).alias("earliest"))
    numbers = (_ranked(earliest.select("*", bucket(F.col("earliest.place"))), [], ["earliest"])
               .select("planned", F.col("rank").alias("sequence_id")))
    earlier = Window.partitionBy("planned").orderBy("place", "start").rowsBetween(Window.unboundedPreceding, -1)
    places = (planned.join(numbers, "planned")
              .select("place", "start", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")))

    piece = F.substring(F.col("ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return (pieces.select("place", "id", "start", "length", F.col("n_tokens").alias("doc_tokens"), carried(piece).alias("carried"))
            .join(places, ["place", "start"])
            .select("id", "start", "length", "doc_tokens", "carried", "sequence_id", "offset"))


def _with_place(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``place``, the row's number in the tokenised table: from 0, without gaps."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (tokens.groupBy("part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
             .select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return tokens.join(F.broadcast(parts), "part").withColumn("place", F.col("line") + F.col("shift"))


def _ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 in each group by ``order``; ``bucket`` must rise with it."""
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*group, "bucket").agg(F.count("*").alias("n"))
               .select(*group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before")))
    within = Window.partitionBy(*group, "bucket").orderBy(*order)
    return (rows.withColumn("n", F.row_number().over(within)).join(offsets, [*group, "bucket"])
            .withColumn("rank", F.col("ranked_before") + F.col("n") - 1))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                   carried: Callable[[Column], Column] = lambda ids: ids,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``pack`` over the texts of ``docs``, which are tokenised once and stored."""
    tokens = stored(tokenised(docs, tokenizer_path, end_id, id_col, text_col), "packing-tokens")
    return pack(tokens, capacity, carried).withColumnRenamed("id", id_col)


def plan(rests: dict[int, int], full: int, capacity: int) -> tuple[int, list[Pattern]]:
    """How long a piece of a document's rest may be, and the patterns that hold all pieces.

    ``rests`` counts documents by the tokens left after whole sequences, ``full`` counts
    whole sequences. Rests stay whole unless that pads more than ``PADDING_GOAL``.
    """
    units, best = -(-capacity // GRAIN), None
    tokens = sum(r * n for r, n in rests.items())
    longest = capacity
    while longest >= max(GRAIN, capacity // 16):
        demand: dict[int, int] = {}
        for rest, n in rests.items():
            for length, times in ((longest, rest // longest), (rest % longest, 1)):
                if length and times:
                    size = -(-length // GRAIN)
                    demand[size] = demand.get(size, 0) + n * times
        patterns = cutting_stock(demand, units)
        used = sum(n for _, n in patterns)
        if best is None or used < best[0]:
            best = (used, longest, patterns)
        if used * capacity * (1 - PADDING_GOAL) <= tokens:
            break
        longest //= 2
    _, longest, patterns = best
    return longest, patterns + ([({units: 1}, full)] if full else [])


def cutting_stock(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold exactly ``demand`` pieces of each size in few bins of ``capacity``.

    Revised simplex over the patterns found so far; the dual prices of the sizes go to
    the knapsack, whose best pattern enters the basis while it is worth more than a bin.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    need = np.array([demand[s] for s in sizes], float)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))  # kept up to date by element-wise steps: no threaded linear algebra here
    use = need / np.diag(basis)
    for _ in range(40 * len(sizes)):  # a plan is complete at every step; this only bounds its polish
        prices = inverse.sum(axis=0)
        column, value = _best_pattern(sizes, prices, capacity)
        if value <= 1.001:  # by duality, no plan needs 0.1 % fewer bins than this one
            break
        change = (inverse * column).sum(axis=1)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves] = column
        use -= ratio[leaves] * change
        use[leaves] = ratio[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= change[:, None] * row
        inverse[leaves] = row
    whole = np.floor(np.maximum(use, 0) + 1e-6).astype(np.int64)
    counts = basis.round().astype(np.int64)
    rest = need.astype(np.int64) - counts @ whole
    while (rest < 0).any():  # rounding errors of the solver: give back a bin of what is over
        over = int(np.flatnonzero((counts[int(np.flatnonzero(rest < 0)[0])] > 0) & (whole > 0))[0])
        whole[over] -= 1
        rest += counts[:, over]
    found = [({int(s): int(c) for s, c in zip(sizes, counts[:, k]) if c}, int(n)) for k, n in enumerate(whole) if n]
    return found + _fill({int(s): int(n) for s, n in zip(sizes, rest) if n}, capacity)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable content of one bin: an unbounded knapsack."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room], choice[room] = best[room - 1], -1
        if fits:
            worth = best[room - sizes[:fits]] + prices[:fits]
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], choice[room] = worth[k], k
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
    return column, float(best[capacity])


def _fill(rest: dict[int, int], capacity: int) -> list[Pattern]:
    """Bins for the few pieces that rounding down left over, each filled as far as the rest allows."""
    found: list[Pattern] = []
    while rest:
        largest = max(rest)
        reached, steps = 1, []  # bit k: a fill of k is possible
        for size in sorted(rest, reverse=True):
            for _ in range(min(rest[size] - (size == largest), (capacity - largest) // size)):
                steps.append((size, reached))
                reached |= reached << size
        reached &= (1 << (capacity - largest + 1)) - 1
        room, content = reached.bit_length() - 1, {largest: 1}
        for size, before in reversed(steps):
            if not before >> room & 1:
                content[size] = content.get(size, 0) + 1
                room -= size
        times = min(rest[s] // c for s, c in content.items())
        for s, c in content.items():
            rest[s] -= c * times
        rest = {s: n for s, n in rest.items() if n}
        found.append((content, times))
    return found


def _ranges(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks go to which run of sequences; each pattern is spread over all stretches."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for stretch in range(STRETCHES):
        for k, (content, total) in enumerate(patterns):
            shift = k * 29 % STRETCHES  # rare patterns fall into different stretches
            times = (total * (stretch + 1) + shift) // STRETCHES - (total * stretch + shift) // STRETCHES
            for size, copies in content.items() if times else ():
                low = taken.get(size, 0)
                taken[size] = low + copies * times
                rows.append((size, low, taken[size], first, copies))
            first += times
    return rows

"""Event-time windows, overall or per key, and the strict count threshold.

A window is ``[start, start + size)`` with ``start`` a multiple of the slide
counted from the epoch; it exists only when it holds an event. Tumbling is
sliding with ``slide = size``; overlapping sliding windows each stand on
their own. When the slide is longer than the size the windows leave gaps
and events in a gap belong to no window.

Windows are assigned with Spark's own ``window`` function, so the same code
runs on a batch table and on a watermarked stream (where the window column
carries the event-time watermark and lets append mode close groups).

Overlapping windows do not repeat the events they count. Events of one *pane*
lie in exactly the same windows, so an event is counted once, in its pane, and
windows add up the counts of their panes. There are at most two panes per slide:
the part in which the window that started longest ago is still open, and the rest.

Evidence is kept as a sorted list of structs, ordered by their fields from
the first (normally event time, then id). In batch mode the threshold is
applied *before* any list is built: a cheap partial count finds the windows
that fire, and only their events are shuffled and collected. A stream keeps
one list per open window in state instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "window"


@dataclass(frozen=True)
class WindowSpec:
    """Window size and slide in whole seconds; ``slide_s=None`` means tumbling."""

    size_s: int
    slide_s: int | None = None

    def __post_init__(self) -> None:
        if self.size_s <= 0:
            raise ValueError("window size must be positive")
        if self.slide_s is not None and self.slide_s <= 0:
            raise ValueError("window slide must be positive")

    @property
    def slide(self) -> int:
        return self.slide_s if self.slide_s is not None else self.size_s

    @property
    def gapped(self) -> bool:
        return self.slide > self.size_s


def _seconds(n: int) -> str:
    return f"{n} seconds"


def with_window(df: DataFrame, time_col: str, spec: WindowSpec) -> DataFrame:
    """Add a ``window`` struct column; sliding windows repeat the row once per window.

    For gapped windows only rows that fall inside a window are kept, and the
    window tumbles by the slide (its end is fixed up by ``window_bounds``).
    """
    t = F.col(time_col)
    if spec.gapped:
        inside = F.pmod(F.unix_micros(t), F.lit(spec.slide * 1_000_000)) < F.lit(spec.size_s * 1_000_000)
        return df.where(inside).withColumn(WINDOW, F.window(t, _seconds(spec.slide)))
    if spec.slide == spec.size_s:
        return df.withColumn(WINDOW, F.window(t, _seconds(spec.size_s)))
    return df.withColumn(WINDOW, F.window(t, _seconds(spec.size_s), _seconds(spec.slide)))


def pane_start(time_us: Column, size_us: Column, slide_us: Column) -> Column:
    """The first instant of the pane that holds a time, all in microseconds."""
    into_slide, rest = F.pmod(time_us, slide_us), F.pmod(size_us, slide_us)
    return time_us - into_slide + F.when(into_slide >= rest, rest).otherwise(0)


def window_starts(time_us: Column, size_us: Column, slide_us: Column) -> Column:
    """The starts of all windows that hold a time, in microseconds; empty in a gap between windows."""
    newest = time_us - F.pmod(time_us, slide_us)
    oldest = time_us - size_us - F.pmod(time_us - size_us, slide_us) + slide_us
    return F.when(oldest <= newest, F.sequence(oldest, newest, slide_us)).otherwise(F.array().cast("array<bigint>"))


def window_bounds(spec: WindowSpec) -> list[Column]:
    """``window_start`` and ``window_end`` columns from the ``window`` struct."""
    start = F.col(f"{WINDOW}.start")
    end = (
        F.timestamp_micros(F.unix_micros(start) + F.lit(spec.size_s * 1_000_000))
        if spec.gapped
        else F.col(f"{WINDOW}.end")
    )
    return [start.alias("window_start"), end.alias("window_end")]


def collect_windows(
    events: DataFrame,
    *,
    time_col: str,
    spec: WindowSpec,
    evidence: list[Column],
    key: Column | None = None,
    threshold: int = 0,
) -> DataFrame:
    """Windows holding more than ``threshold`` events, with their sorted evidence.

    ``evidence`` are the fields of one evidence struct per event; the list is
    sorted by them in order (NULLs first). ``key``, when given, splits the
    windows per key value; rows whose key is NULL are skipped.

    Returns ``[key,] window_start, window_end, event_count, events``.
    """
    cols = [F.col(time_col).alias("_t"), F.struct(*evidence).alias("_ev")]
    if key is not None:
        cols.insert(0, key.alias("key"))
    rows = events.select(*cols)
    if key is not None:
        rows = rows.where(F.col("key").isNotNull())
    keys = ["key"] if key is not None else []
    if threshold >= 1 and not events.isStreaming and spec.slide < spec.size_s:
        return _paned_windows(rows, keys, spec, threshold)
    windowed = with_window(rows, "_t", spec)
    group = [*keys, WINDOW]

    if threshold >= 1 and not events.isStreaming:
        # Count first (partial aggregation, a few bytes per window), then ship
        # and collect only the events of windows that fire.
        fired = (
            windowed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > F.lit(threshold))
            .select(*group)
        )
        windowed = windowed.join(fired, on=group, how="left_semi")

    out = windowed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sort_array(F.collect_list("_ev")).alias("events"),
    )
    if threshold >= 0:
        out = out.where(F.col("event_count") > F.lit(threshold))
    return out.select(*(["key"] if key is not None else []), *window_bounds(spec), "event_count", "events")


def _paned_windows(rows: DataFrame, keys: list[str], spec: WindowSpec, threshold: int) -> DataFrame:
    """``collect_windows`` for windows that overlap: events are repeated only for windows that fire."""
    size, slide = F.lit(spec.size_s * 1_000_000), F.lit(spec.slide * 1_000_000)
    paned = rows.withColumn("_pane", pane_start(F.unix_micros("_t"), size, slide))
    starts = F.explode(window_starts(F.col("_pane"), size, slide)).alias("_start")
    fired = (paned.groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n")).select("*", starts)
             .groupBy(*keys, "_start").agg(F.sum("_n").alias("_n"), F.collect_list("_pane").alias("_panes"))
             .where(F.col("_n") > F.lit(threshold)).select(*keys, "_start", F.explode("_panes").alias("_pane")))
    return (paned.join(fired, [*keys, "_pane"]).groupBy(*keys, "_start")
            .agg(F.count(F.lit(1)).alias("event_count"), F.sort_array(F.collect_list("_ev")).alias("events"))
            .select(*keys, F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + size).alias("window_end"), "event_count", "events"))


def watermark(df: DataFrame, time_col: str, delay_s: int, name: str = "all_traffic") -> DataFrame:
    """Event-time watermark set on every row of ``df``, before any rule filter.

    Catalyst would otherwise push a later filter below ``withWatermark``, so
    only matching rows would advance event time and a quiet rule could hold
    its alerts back for ever. The ``observe`` node is a barrier that filter
    pushdown does not cross; it is added only for streams, so batch plans keep
    their pushdown.
    """
    marked = df.withWatermark(time_col, _seconds(delay_s))
    if df.isStreaming:
        marked = marked.observe(name, F.count(F.lit(1)).alias("rows"))
    return marked


def closed_by_watermark(moment: Column, name: str, delay_s: int) -> Column:
    """``moment``, computed from the event time of a watermarked stream, as a column that closes its groups.

    Groups with this column among their keys are final once the watermark passes it. Spark marks event times in the
    column's metadata and carries the mark over to ``window`` columns only, whose sizes are fixed in the query.
    """
    return moment.alias(name, metadata={"spark.watermarkDelayMs": delay_s * 1000})


def late_window_count(time_col: Column, cutoff: Column, spec: WindowSpec) -> Column:
    """How many of the windows holding ``time_col`` end at or before ``cutoff`` (0 when cutoff is NULL).

    Those are the windows a watermark at ``cutoff`` has already closed, so an
    event arriving then no longer counts in them.
    """
    size = F.lit(spec.size_s * 1_000_000)
    slide = F.lit(spec.slide * 1_000_000)
    t = F.unix_micros(time_col)
    cut = F.unix_micros(cutoff)
    first_k = F.floor((t - size) / slide) + 1
    last_k = F.floor(t / slide)
    closed_upto = F.least(last_k, F.floor((cut - size) / slide))
    # least() skips a NULL, so an event with no cutoff needs its own branch.
    return F.when(cut.isNull(), 0).otherwise(F.greatest(closed_upto - first_k + 1, F.lit(0))).cast("int")

"""Alerts: one per fired window, naming the events behind it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.alerttext import search_query

ALERT_COLUMNS = ["key", "window_start", "window_end", "event_count", "uuids", "name", "shortDesc", "desc", "esQuery"]


@dataclass(frozen=True)
class AlertText:
    """The constant texts of a rule's alerts."""

    name: str
    short_desc: str | None
    desc: str | None


def create_alerts(windows: DataFrame, text: AlertText, id_field: str = "uuid",
                  null_text: str | None = "null", keyed: bool = True) -> DataFrame:
    """Alerts from fired windows (``collect_windows`` output).

    ``uuids`` are the ``id_field`` of each window's evidence in evidence
    order, as text; a ready ``uuids`` column is used as it is.
    """
    if "uuids" in windows.columns:
        uuids = F.col("uuids")
    else:
        uuids = F.transform("events", lambda e: e[id_field].cast("string"))
    lead = ["key"] if keyed else []
    return windows.select(
        *lead, "window_start", "window_end", "event_count",
        uuids.alias("uuids"),
        F.lit(text.name).cast("string").alias("name"),
        F.lit(text.short_desc).cast("string").alias("shortDesc"),
        F.lit(text.desc).cast("string").alias("desc"),
    ).withColumn("esQuery", search_query(F.col("uuids"), null_text))

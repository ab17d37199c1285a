"""Alert strings: the search string that retrieves an alert's events, and the wire JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five public alert fields, in wire order.
ALERT_FIELDS = ("uuids", "name", "shortDesc", "desc", "esQuery")


def search_query(uuids: Column, null_text: str | None = "null") -> Column:
    """``uuid: ("a" OR "b")`` for a list of event ids.

    Ids keep their order and repeats and are not escaped. A NULL id prints as
    ``null_text``; with ``null_text=None`` NULL ids are left out. An empty or
    NULL list gives NULL rather than a broken string.
    """
    joined = (
        F.array_join(uuids, '" OR "', null_text)
        if null_text is not None
        else F.array_join(uuids, '" OR "')
    )
    return F.when(
        F.size(uuids) > 0,
        F.concat(F.lit('uuid: ("'), joined, F.lit('")')),
    )


def alert_json(df_cols: list[str] | tuple[str, ...] = ALERT_FIELDS) -> Column:
    """Pretty-printed JSON of the alert fields, nulls kept, in the given order."""
    return F.to_json(
        F.struct(*[F.col(c) for c in df_cols]),
        {"pretty": "true", "ignoreNullFields": "false"},
    )

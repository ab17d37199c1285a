"""What counts as a word: the longest stretches without a space or one of the controls tab to carriage return.

Python's ``bytes.split()`` splits at exactly these characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """The words of a text in order; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")

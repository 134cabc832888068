"""Exact distinct counts of integer keys using bitmaps of 64-bit words.

Grouping by ``bitmap_word_index`` instead of the key packs up to 64 adjacent keys into one shuffled
row. Sparse keys take one row each, as they would without a bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(key: Column) -> Column:
    """Return the index of the 64-bit word that contains the key's bit."""
    return F.shiftright(key, 6)


def bitmap_count_distinct(key: Column) -> Column:
    """Count the distinct non-null keys in a group that shares one ``bitmap_word_index``."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    return F.coalesce(F.bit_count(F.bit_or(mask)), F.lit(0))

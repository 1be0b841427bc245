"""Bitmap encoding of message offsets as 64-bit words.

Offsets are dense, so aggregating each word with ``bit_or`` collapses up to 64 messages, and any number of
duplicates, into one row before a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def offset_word_index() -> Column:
    """Return the index of the bitmap word that contains ``msg_offset``."""
    return shiftright("msg_offset", 6)


def offset_bitmask() -> Column:
    """Return a 64-bit mask with only the bit for ``msg_offset`` set."""
    return expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))")

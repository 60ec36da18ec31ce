"""Fixed-size bit arrays built with a distributed aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the bitmaps returned by Spark's `bitmap_construct_agg`.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


def build_bit_array(positions_df: DataFrame, n_bytes: int) -> bytes:
    """Return `n_bytes` bytes with bit `position % 8` of byte `position // 8` set for each row.

    Only the aggregated bitmaps are collected to the driver, regardless of the input row count.
    """
    pages_df = positions_df.groupBy(F.expr(f"position DIV {_PAGE_BITS}")).agg(
        F.expr(f"bitmap_construct_agg(position % {_PAGE_BITS})")
    )
    buffer = bytearray(n_bytes + _PAGE_BYTES)
    for page_no, page in pages_df.collect():
        buffer[page_no * _PAGE_BYTES : (page_no + 1) * _PAGE_BYTES] = page
    return bytes(buffer[:n_bytes])

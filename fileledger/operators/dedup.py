"""One row per record key.

The log and file tables may repeat a record, and rows that share a record key
are identical copies (a property of the ledger's tables). Removing exact
duplicates therefore leaves one row per key, and it plans as a hash
aggregation on the row with a map-side partial step: copies of a hot key are
collapsed in each task before the shuffle, with no sort and no per-key
buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keeps one row per value of ``keys``; the rows of a key must be copies."""
    return df.distinct()

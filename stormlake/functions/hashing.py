"""Row fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(col: Column) -> Column:
    # Length-prefixed text, with a marker for NULL, so that NULL, 'NA' and ''
    # differ and ('a_b', 'c') never collides with ('a', 'b_c').
    s = col.cast("string")
    return F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(s).cast("string"),
                                                              F.lit(":"), s))


def row_hash(*cols) -> Column:
    """Lower-case hex MD5 of the listed columns, NULL-aware and unambiguous."""
    parts = [_field(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def hash_prefix_value(hash_col) -> Column:
    """First 15 hex digits of a fingerprint as a number, for order-free table digests."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(20,0)")

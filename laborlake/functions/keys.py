"""Hashed surrogate keys for the star schema.

Keys are computed from natural values, never looked up, so the fact and
its dimensions can be built in parallel with no join between them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 bytes of the value.

    One column: its MD5, and null stays null. Several columns: MD5 of the
    values joined by '-', a null counting as the empty string.
    """
    if len(cols) == 1:
        return F.md5(cols[0])
    return F.md5(F.concat_ws("-", *[F.coalesce(c, F.lit("")) for c in cols]))

"""Reproducible key hashing for sampling and splitting.

``key_hash32(seed, user, item)`` is the first 8 hexadecimal digits, read as an
unsigned integer, of the lower-case MD5 of the UTF-8 text
``seed|user_key|item_key``. It depends only on the keys, never on row order or
partitioning, so samples and splits are identical on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash32(seed: int, user_key: Column, item_key: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(str(int(seed))), user_key, item_key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

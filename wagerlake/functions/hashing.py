"""Remainder of a 128-bit MD5 digest, as a column expression.

``conv`` on a whole 32-digit digest overflows, so the digest is folded in four
32-bit chunks: ``r = (r * 2^32 + chunk) mod m``. For ``m <= 2^31`` every
intermediate value fits in a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_mod(text: Column, modulus: int) -> Column:
    """(md5(text) read as an unsigned 128-bit integer) mod ``modulus``."""
    if not 1 <= modulus <= 2 ** 31:
        raise ValueError("modulus must lie in [1, 2^31]")
    digest = F.md5(text.cast("string"))
    m = F.lit(modulus).cast("long")
    r = F.lit(0).cast("long")
    for start in (1, 9, 17, 25):
        chunk = F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        r = F.pmod(r * F.lit(2 ** 32).cast("long") + chunk, m)
    return r

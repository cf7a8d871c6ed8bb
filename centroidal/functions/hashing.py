"""Reproducible randomness from hashes.

Spark's seeded ``sample`` and ``rand`` depend on partitioning, so draws
are derived from a hash of the seed and the row's identity instead. The
same row gives the same draw on any layout, in any engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0
TWO_53 = 9007199254740992.0


def _md5(seed: int | Column, replicate: int | Column, key: Column) -> Column:
    """MD5 digest of ``'seed:replicate:key'`` in lower-case hex digits."""
    text = F.concat_ws(
        ":",
        F.lit(seed).cast("string") if isinstance(seed, int) else seed.cast("string"),
        F.lit(replicate).cast("string") if isinstance(replicate, int) else replicate.cast("string"),
        key.cast("string"),
    )
    return F.md5(text)


def md5_below(seed: int | Column, replicate: int | Column, key: Column, fraction: float) -> Column:
    """Whether :func:`md5_uniform` is less than ``fraction``, by comparing hex digits, which is faster."""
    least = math.ceil(fraction * TWO_32)
    if not 0 < least < TWO_32:
        return F.lit(least > 0)
    return _md5(seed, replicate, key) < F.lit(f"{least:08x}")


def md5_uniform(seed: int | Column, replicate: int | Column, key: Column) -> Column:
    """Uniform draw in [0, 1) from the MD5 digest of ``'seed:replicate:key'``.

    The first eight hex digits of the digest, read as an unsigned integer,
    are divided by 2^32.
    """
    return F.conv(F.substring(_md5(seed, replicate, key), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_32)


def hash_uniform(*parts: Column) -> Column:
    """Uniform draw in (0, 1) from a 64-bit xxHash of the given columns."""
    h = F.xxhash64(*parts)
    bits = F.shiftrightunsigned(h, 11)  # 53 random bits
    return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def hash_normal(seed: int, *parts: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = hash_uniform(F.lit(seed), F.lit(1), *parts)
    u2 = hash_uniform(F.lit(seed), F.lit(2), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

"""Java-compatible string hashes for choosing output shards.

Both hashes are ``h = 31*h + x`` wrapped to 32 bits:

* :func:`text_hash` starts at 1 and runs over the UTF-8 bytes read as signed bytes (the hash of
  Hadoop's ``Text`` keys);
* :func:`string_hash` starts at 0 and runs over UTF-16 code units (``java.lang.String``).

The shard is ``(h & 0x7fffffff) % n``.  The arithmetic is kept modulo 2^32 in a long at every
step, which gives the same low 31 bits as Java's wrapping int arithmetic.  Everything is a
built-in higher-order expression, so it runs in the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = 4294967295
_MASK31 = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _poly_hash(hex_units: Column, width: int, seed: int, signed_bytes: bool) -> Column:
    n_units = (F.length(hex_units) / F.lit(width)).cast("int")

    def step(h: Column, i: Column) -> Column:
        unit = F.conv(F.substring(hex_units, i * width + 1, width), 16, 10).cast("bigint")
        if signed_bytes:
            unit = F.when(unit >= 128, unit - 256).otherwise(unit)
        return (h * 31 + unit).bitwiseAND(F.lit(_MASK32))

    units = F.when(n_units > 0, F.sequence(F.lit(0), n_units - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(units, F.lit(seed).cast("bigint"), step)


def text_hash(s: Column | str) -> Column:
    """Hash of the UTF-8 bytes of ``s`` (seed 1, signed bytes), modulo 2^32, as a long."""
    return _poly_hash(F.hex(F.encode(_col(s), "UTF-8")), 2, 1, True)


def string_hash(s: Column | str) -> Column:
    """``java.lang.String.hashCode`` of ``s`` (seed 0, UTF-16 units), modulo 2^32, as a long."""
    return _poly_hash(F.hex(F.encode(_col(s), "UTF-16BE")), 4, 0, False)


def shard_of(hash32: Column, n: int) -> Column:
    """``(h & Integer.MAX_VALUE) % n`` for a 32-bit hash held modulo 2^32."""
    return (hash32.bitwiseAND(F.lit(_MASK31)) % F.lit(n)).cast("int")


def text_shard(s: Column | str, n: int) -> Column:
    """Shard of ``s`` under the UTF-8 signed-byte hash."""
    return shard_of(text_hash(s), n)


def string_shard(s: Column | str, n: int) -> Column:
    """Shard of ``s`` under ``String.hashCode``."""
    return shard_of(string_hash(s), n)

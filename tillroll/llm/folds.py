"""Rows that a model may learn from and rows held out to test it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id's text modulo ``modulus``: an even split that depends
    on the id alone. NULL ids get remainder -1."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus, F.lit(-1))


def share_of(id_col: str, fraction: float) -> Column:
    """True for about ``fraction`` of the ids, the same ones every time."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < int(fraction * 1_000_000)

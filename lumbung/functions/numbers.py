"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumbung.functions._cols import as_col


def round_half_even(col, digits: int = 2) -> Column:
    """Round the scaled binary value half to even, as NumPy does (``round`` is half-up)."""
    scale = float(10**digits)
    return F.rint(as_col(col) * F.lit(scale)) / F.lit(scale)

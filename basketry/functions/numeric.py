"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant for doubles: 2^27 + 1.
_SPLITTER = 134217729.0


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, nearest to its exact binary value,
    exact ties to even.

    ``round``/``bround`` round the shortest decimal text of the double, and
    ``rint(x * 10^d)`` suffers from the rounding of the product, so 2.675
    (really 2.67499999...) would come out as 2.68.  Here the product is
    computed exactly as ``p + err`` (Dekker's two-product), and the rounding
    decision looks at the exact remainder.
    """
    scale = float(10**digits)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    err = (x_hi * F.lit(scale) - p) + x_lo * F.lit(scale)
    f = F.floor(p).cast("double")
    s = (p - f - F.lit(0.5)) + err
    up = F.when(s > 0, F.lit(1.0)).when(s < 0, F.lit(0.0)).otherwise(
        F.when(F.pmod(f, F.lit(2.0)) == 0, F.lit(0.0)).otherwise(F.lit(1.0))
    )
    rounded = (f + up) / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(rounded)


def log1p_checked(x: Column, name: str = "value") -> Column:
    """ln(1 + x); values at or below -1 raise instead of becoming null."""
    return F.when(
        x <= F.lit(-1.0), F.raise_error(F.lit(f"log1p undefined for {name} <= -1"))
    ).otherwise(F.log1p(x))


def safe_ratio(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """numerator / denominator, ``default`` when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))

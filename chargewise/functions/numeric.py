"""Exact rounding of storage and money figures.

Every published figure is rounded half up (away from zero) to two places.
Quotients are computed with integer division on decimals, so a byte count
divided by 1024^3 never picks up a binary or six-place decimal error before
it is rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes in one GB as the report counts them (1024^3).
GB = 1024**3

_WIDE = "decimal(30,0)"


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def round_quotient(numerator, denominator, places: int = 2, precision: int = 18) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, exactly.

    ``numerator`` is an integral column (bytes, or a sum of them) and
    ``denominator`` a positive integer or integral column.  The result is a
    ``decimal(precision, places)``; it is null when the numerator is null.
    """
    num = _col(numerator).cast(_WIDE)
    den = _col(denominator).cast(_WIDE)
    scale = 10**places
    magnitude = F.call_function("div", F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-places))
    return (signed.cast(f"decimal({precision},0)") * unit).cast(f"decimal({precision},{places})")


def round_decimal_quotient(numerator, denominator, places: int = 2, precision: int = 18, in_scale: int = 2) -> Column:
    """Half-up quotient of two decimals that both carry ``in_scale`` places.

    Used for ratios of already rounded GB figures: both operands are scaled
    to integers first, so the quotient is exact before rounding.
    """
    factor = F.lit(10**in_scale)
    num = (_col(numerator) * factor).cast(_WIDE)
    den = (_col(denominator) * factor).cast(_WIDE)
    return round_quotient(num, den, places, precision)


def round_money(value, places: int = 2, precision: int = 18) -> Column:
    """Round an exact decimal expression half up and fix its type."""
    return F.round(_col(value), places).cast(f"decimal({precision},{places})")


def bytes_to_gb(byte_sum, unit_bytes: int = GB) -> Column:
    """A byte count in GB, rounded half up to two places."""
    return round_quotient(byte_sum, unit_bytes)


def wide_sum(column) -> Column:
    """Sum of a bigint column (or column name) without overflow: summed as decimal(38,0)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col.cast("decimal(20,0)"))


def half_up_sql(numerator: str, denominator: str) -> str:
    """DuckDB text for the same exact half-up quotient, for reference queries."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    q = f"((abs({n}) * 200 + {d}) // (2 * {d}))"
    return f"CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DECIMAL(18,0)) * 0.01"

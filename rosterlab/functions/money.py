"""Money arithmetic with four decimals.

Money is ``decimal(19,4)``. Products are rounded half away from zero to four
decimals and quotients are truncated toward zero to four decimals. Operands are
narrowed to ``decimal(18,4)`` first so that Spark's product keeps all eight
decimals (``decimal(37,8)``) and the single rounding step is exact; a product of
two ``decimal(19,4)`` values would already be rounded once, to seven decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
_NARROW = "decimal(18,4)"


def money(value: Decimal | int | str) -> Column:
    """A money literal."""
    return F.lit(Decimal(str(value))).cast(MONEY_TYPE)


def mul_round4(a: Column, b: Column) -> Column:
    """``a × b`` rounded half away from zero to four decimals."""
    return F.round(a.cast(_NARROW) * b.cast(_NARROW), 4).cast(MONEY_TYPE)


def div_trunc4(a: Column, b: Column) -> Column:
    """``a / b`` truncated toward zero to four decimals; NULL when ``b`` is 0.

    Spark keeps 20 decimals of a ``decimal(18,4)`` quotient. A quotient of two
    four-decimal amounts below 10^14 that is not a multiple of 0.0001 lies at
    least 10^-18 away from one, so truncating the 20-decimal value is exact.
    """
    q = F.when(b != 0, a.cast(_NARROW) / b.cast(_NARROW))
    return F.when(q >= 0, F.floor(q, F.lit(4))).otherwise(F.ceil(q, F.lit(4))).cast(_NARROW)


def rescale(salary: Column, old_min: Column, new_min: Column) -> Column:
    """``trunc(salary / old_min, 4) × new_min``, rounded to four decimals."""
    return mul_round4(div_trunc4(salary, old_min), new_min)

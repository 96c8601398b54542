"""Exact decimal helpers shared by every report.

Money is ``DECIMAL`` end to end. Spark's decimal division keeps as few as six
fractional digits and then rounds, so ``round(a / b, 2)`` can round twice and
land one hundredth off. The helpers here round a ratio exactly, with integer
arithmetic on decimals: ``round(x)`` half away from zero equals
``floor((2|n| + |d|) / 2|d|)`` with the sign of ``n·d``, and that floor is
taken as ``(m - m % k) / k``, a division with an integer result that Spark
performs without loss.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
WIDE = DecimalType(30, 2)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, places: int,
                scale: int = 1) -> Column:
    """``scale · num / den`` rounded half away from zero to ``places``.

    NULL when either side is NULL or ``den`` is 0. ``num`` and ``den`` may be
    decimals or integers; the result is ``DECIMAL(38, places)``.
    """
    n = _as_col(num).cast(WIDE)
    d = _as_col(den).cast(WIDE)
    factor = F.lit(2 * scale * 10 ** places).cast(DecimalType(20, 0))
    m = F.abs(n) * factor + F.abs(d)
    k = F.abs(d) * F.lit(2).cast(DecimalType(1, 0))
    units = ((m - m % k) / k).cast(DecimalType(28, 0))
    step = F.lit(Decimal(1).scaleb(-places)).cast(DecimalType(places + 1, places))
    magnitude = (units * step).cast(DecimalType(38, places))
    negative = (n < 0) != (d < 0)
    value = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, value).cast(DecimalType(38, places))


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Percentage ``100 · num / den`` rounded half away from zero."""
    return round_ratio(num, den, places, scale=100)


def exact_mean(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean from a sum and a count, rounded half away from zero; NULL if count is 0."""
    return round_ratio(total, count, places)


def mean_of(col: Column | str, places: int) -> Column:
    """Aggregate: exact mean of a column, rounded; NULL values are skipped."""
    c = _as_col(col)
    return exact_mean(F.sum(c.cast(WIDE)), F.count(c), places)


def fixed2(col: Column | str) -> Column:
    """Text of a number with exactly two decimals, such as ``24.50``."""
    return _as_col(col).cast(DecimalType(38, 2)).cast("string")


def labelled(col: Column | str, suffix: str) -> Column:
    """Two-decimal text followed by ``suffix``; NULL when the number is NULL."""
    return F.concat(fixed2(col), F.lit(suffix))


def line_revenue(quantity: str = "quantity_ordered", price: str = "price_each") -> Column:
    """Revenue of one order line: quantity times unit price, exact."""
    return F.col(quantity).cast(DecimalType(10, 0)) * F.col(price)


def person_name(last: str = "last_name", first: str = "first_name") -> Column:
    """``last first`` with one space; NULL when either part is NULL."""
    return F.concat(F.col(last), F.lit(" "), F.col(first))


def norm_text(col: Column | str) -> Column:
    """Trimmed, lower-cased text, for comparing codes typed with varying case."""
    return F.lower(F.trim(_as_col(col)))

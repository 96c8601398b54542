"""Exact rounding of ratios: half away from zero, no double rounding, NULL on zero denominators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cashlane.functions.exact import labelled, pct, round_ratio


def _expected(num: int, den: int, places: int, scale: int) -> Decimal | None:
    """Rounding of ``scale · num / den`` in plain Python integers."""
    if den == 0:
        return None
    n, d = num * scale * 10 ** places, den
    sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
    units = (2 * abs(n) + abs(d)) // (2 * abs(d))
    return (Decimal(sign * units) / Decimal(10) ** places).quantize(Decimal(1).scaleb(-places))


def test_ratio_matches_integer_rounding(spark):
    cases = [(1, 8, 2), (-1, 8, 2), (23, 160, 2), (201, 20000, 2), (5, 0, 2), (0, 7, 2),
             (-7, -3, 2), (10 ** 14 + 5, 3, 7), (123456789, 1000, 0), (1, 3, 4), (-2, 3, 0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    for places in (0, 2, 4, 7):
        got = [r[0] for r in df.select(round_ratio("a", "b", places, scale=100)).collect()]
        want = [_expected(a, b, places, 100) for a, b, _ in cases]
        assert got == want, places


def test_half_cent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 800), (-1, 800), (3, 800)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38")]


def test_labels_keep_two_decimals_and_null(spark):
    df = spark.createDataFrame([(Decimal("50"),), (None,)], "x decimal(38,2)")
    got = [r[0] for r in df.select(labelled("x", "%")).collect()]
    assert got == ["50.00%", None]


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(1, 0)], "a long, b long")
    assert df.select(pct("a", "b")).first()[0] is None
    assert df.select(F.lit(1)).count() == 1

"""The receipts forecast from past days against what came in later, and against made-up customers of known habits."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashlane.operators.bases import order_totals
from cashlane.plans.cash_forecast import cash_receipts_forecast, order_receipts
from cashlane.sources.tables import SCHEMAS, Tables, read_tables


@pytest.mark.parametrize("as_of", [datetime.date(2024, 3, 31), datetime.date(2025, 9, 30)])
def test_past_forecasts_meet_later_receipts(spark, sf_small, as_of):
    t = read_tables(spark, sf_small)
    forecast = {r.week_start: r for r in cash_receipts_forecast(t, 8, as_of).collect()}
    assert sorted(forecast) == [as_of + datetime.timedelta(days=7 * w + 1) for w in range(8)]
    known = order_totals(t).where(F.col("order_date") <= F.lit(as_of)).select("order_number", "customer_number")
    came = dict(order_receipts(t).join(known, ["order_number", "customer_number"]).where(F.col("payment_date") > F.lit(as_of))
                .groupBy(F.floor((F.datediff("payment_date", F.lit(as_of)) - 1) / 7)).agg(F.sum("amount")).collect())
    actual = {as_of + datetime.timedelta(days=7 * w + 1): came.get(w, Decimal(0)) for w in range(8)}
    total = sum(actual.values())
    assert abs(sum(r.expected_amount for r in forecast.values()) - total) < total / 5
    assert sum(r.lower <= actual[w] <= r.upper for w, r in forecast.items()) >= 6


def made_up_tables(spark, orders, receipts):
    """Tables with orders (number, customer, day, value) and receipts (order, customer, day, amount), made up for the test."""
    start = datetime.date(2024, 1, 1)
    day = lambda n: start + datetime.timedelta(days=n)
    rows = {
        "order_headers": [(o, day(d), day(d + 9), None, None, None, c) for o, c, d, _ in orders],
        "order_details": [(o, "P", 1, Decimal(v), 1) for o, _, _, v in orders],
        "payments": [(c, f"K{i}", day(d), Decimal(a)) for i, (_, c, d, a) in enumerate(receipts)],
        "remittances": [(c, f"K{i}", o, Decimal(a)) for i, (o, c, _, a) in enumerate(receipts)] * 2,
        "customer_terms": [(1, None), (2, 30), (2, 30)],
    }
    return Tables(lambda name: spark.createDataFrame(rows[name], SCHEMAS[name]))


def test_habits_of_customers_and_part_payments(spark):
    """Customer 1 pays after 5 days, customer 2 after 40; each has one order of yesterday, half paid."""
    last, delay = 390, {1: 5, 2: 40}
    orders = [(100 * c + i, c, 10 * i, 100) for c in (1, 2) for i in range(39)] + [(999, 3, 0, 70)]
    receipts = [(o, c, d + delay[c], 100) for o, c, d, _ in orders if c in delay]
    t = made_up_tables(spark, orders + [(501, 1, last, 1000)], receipts + [(501, 1, last, 500)])
    quick = cash_receipts_forecast(t, 4).orderBy("week_start").collect()
    t = made_up_tables(spark, orders + [(501, 2, last, 1000)], receipts + [(501, 2, last, 500), (501, 2, last + 1, 400)])
    slow = cash_receipts_forecast(t, 4).orderBy("week_start").collect()
    assert quick[0].week_start == datetime.date(2024, 1, 1) + datetime.timedelta(days=last + 1)
    assert quick[0].expected_amount > 400 and slow[0].expected_amount < 100


def test_nothing_open_and_no_orders(spark):
    assert cash_receipts_forecast(made_up_tables(spark, [(1, 1, 0, 10)], [(1, 1, 0, 25)])).count() == 0
    assert cash_receipts_forecast(made_up_tables(spark, [], [])).count() == 0

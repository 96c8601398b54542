"""Customers shared by periods, and orders to expect. Customers and orders are made up unless read from the samples."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from cashlane.plans import activity
from cashlane.sources.tables import read_tables

FIRST = dt.date(2020, 1, 1)


def _orders(spark, folder, rows):
    """Tables whose order headers are (customer, day) pairs."""
    orders = spark.createDataFrame([(c, FIRST + dt.timedelta(days=int(d))) for c, d in rows], "customer_number bigint, order_date date")
    return read_tables(spark, folder).with_table("order_headers", orders)


def _simulated(customers, days, seed):
    """Order days of customers that stop for good after some repeat order."""
    rng, rows = random.Random(seed), []
    for customer in range(customers):
        rate, stop, day = rng.gammavariate(1.5, 1 / 40), rng.betavariate(1, 4), rng.uniform(0, days / 3)
        rows.append((customer, day))
        while (day := day + rng.expovariate(rate)) < days:
            rows.append((customer, day))
            if rng.random() < stop:
                break
    return rows


def test_years_are_compared_within_the_stated_error(spark, sf_small, tmp_path):
    t = read_tables(spark, sf_small)
    rows = activity.returning_customers_between_years(t, str(tmp_path / "days")).collect()
    seen = {}
    for r in t.order_headers.selectExpr("year(order_date) y", "customer_number c").distinct().collect():
        seen.setdefault(r.y, set()).add(r.c)
    assert {(r.first_year, r.second_year) for r in rows} == {(a, b) for a in seen for b in seen if a < b}
    for r in rows:
        first, second = seen[r.first_year], seen[r.second_year]
        allowed = 0.05 * len(first | second)
        for estimate, exact in ((r.first_customers, first), (r.second_customers, second), (r.both_customers, first & second)):
            assert abs(estimate - len(exact)) <= allowed


def test_many_customers_and_overlapping_periods(spark, sf_tiny):
    t = _orders(spark, sf_tiny, [(c, d) for d in range(4) for c in range(d * 20_000, d * 20_000 + 40_000)])
    periods = spark.createDataFrame([(1, FIRST, FIRST + dt.timedelta(days=1)), (2, FIRST + dt.timedelta(days=1), FIRST + dt.timedelta(days=9)),
                                     (3, dt.date(1999, 1, 1), dt.date(1999, 2, 1))], "period int, first_day date, last_day date")
    row, = activity.returning_customers(activity.daily_customers(t), periods).collect()
    for estimate, exact in ((row.first_customers, 60_000), (row.second_customers, 80_000), (row.both_customers, 40_000)):
        assert abs(estimate - exact) <= 5_000


def test_fit_finds_the_top_of_the_likelihood(spark, sf_tiny):
    histories = (activity.order_histories(_orders(spark, sf_tiny, _simulated(1500, 600, 1)))
                 .groupBy("repeat_orders", "recency_days", "age_days").count().withColumnRenamed("count", "customers"))
    rows = histories.toPandas()
    point = activity.fit_activity(histories, 0.02)

    def likelihood(at):
        """The textbook formula, one customer at a time."""
        r, alpha, a, b = activity._shapes(at)
        g, total = math.lgamma, 0.0
        for x, recency, age, n in rows.itertuples(index=False):
            start = g(r + x) - g(r) + r * math.log(alpha) + g(a + b) + g(b + x) - g(b) - g(a + b + x)
            going = (alpha + age) ** -(r + x)
            stopped = a / (b + x - 1) * (alpha + recency) ** -(r + x) if x else 0.0
            total += n * (start + math.log(going + stopped))
        return total

    top, rng = likelihood(point), np.random.default_rng(5)
    for size in (0.01, 0.1, 0.5):
        for _ in range(15):
            assert likelihood(point + rng.normal(0, size, 4)) <= top + 1e-4


def test_later_orders_are_met_better_than_by_repeating_the_last_period(spark, sf_tiny):
    rows = _simulated(2000, 690, 2)
    earlier = [(c, d) for c, d in rows if d < 600]
    days = {(c, int(d)) for c, d in rows}
    model = activity.customer_activity_model(_orders(spark, sf_tiny, earlier)).collect()
    later, last = ({r.customer_number: 0 for r in model} for _ in range(2))
    for c, d in days:
        if c in later:
            later[c] += d >= 600
            last[c] += 510 <= d < 600
    error = sum((r.expected_orders - later[r.customer_number]) ** 2 for r in model)
    assert error < 0.7 * sum((last[c] - later[c]) ** 2 for c in later)
    assert sum(r.expected_orders for r in model) == pytest.approx(sum(later.values()), rel=0.12)
    alike = {}
    for r in model:
        alike.setdefault((r.repeat_orders, r.recency_days, r.age_days), set()).add((r.active_probability, r.expected_orders))
    assert all(len(found) == 1 for found in alike.values())


def test_expected_orders_equal_a_simulation():
    x, age, shapes = np.array([0, 3, 12]), np.array([50.0, 200.0, 300.0]), (1.2, 30.0, 0.8, 3.0)
    r, alpha, a, b = shapes
    rng, runs = np.random.default_rng(1), 200_000
    for i, expected in enumerate(activity._expected_orders(x, age, 90, shapes)):
        arrivals = rng.poisson(rng.gamma(r + x[i], 1 / (alpha + age[i]), runs) * 90)
        until_stop = rng.geometric(np.maximum(rng.beta(a, b + x[i], runs), 1e-12))
        assert expected == pytest.approx(np.minimum(arrivals, until_stop).mean(), rel=0.02)


def test_no_repeat_orders_and_no_orders(spark, sf_tiny):
    rows = activity.customer_activity_model(_orders(spark, sf_tiny, [(1, 0), (1, 0), (2, 9)])).collect()
    assert {(r.customer_number, r.repeat_orders, r.age_days, r.active_probability, r.expected_orders) for r in rows} == {(1, 0, 9, 1, 0), (2, 0, 0, 1, 0)}
    assert activity.customer_activity_model(_orders(spark, sf_tiny, [(1, 0)]).with_table(
        "order_headers", _orders(spark, sf_tiny, [(1, 0)]).order_headers.limit(0))).count() == 0

"""Who comes back: customers shared by two periods, and how many orders to expect from each customer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.functions.exact import pct
from cashlane.sources.storage import checkpoint_root, write_table
from cashlane.sources.tables import Tables

#: Binary logarithm of the hashes a sketch keeps: 16,384 put the error near 0.8 % of all customers compared.
SKETCH_SIZE = 14


def daily_customers(t: Tables) -> DataFrame:
    """One sketch of the ordering customers for each day with orders."""
    return t.order_headers.groupBy("order_date").agg(F.theta_sketch_agg("customer_number", SKETCH_SIZE).alias("customers"))


def returning_customers(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated customers of each two periods, and of both, from daily sketches alone.

    ``periods`` has a few rows of period, first_day and last_day; they may overlap.
    Pairs come with the smaller period first; periods without orders are left out.
    """
    within = F.col("order_date").between(F.col("first_day"), F.col("last_day"))
    merged = days.join(F.broadcast(periods), within).groupBy("period").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    first, second = (merged.select(F.col("period").alias(f"{name}_period"), F.col("customers").alias(name)) for name in ("first", "second"))
    size = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("bigint").alias(name)
    return (first.join(second, F.col("first_period") < F.col("second_period"))
            .select("first_period", "second_period", size("first", "first_customers"), size("second", "second_customers"),
                    size(F.theta_intersection("first", "second"), "both_customers"))
            .withColumn("return_pct", pct("both_customers", "first_customers")))


def returning_customers_between_years(t: Tables, path: str) -> DataFrame:
    """Store the daily sketches at ``path`` and compare all calendar years from them."""
    days = write_table(daily_customers(t), path)
    years = days.select(F.year("order_date").alias("period")).distinct().select(
        "period", F.make_date("period", F.lit(1), F.lit(1)).alias("first_day"), F.make_date("period", F.lit(12), F.lit(31)).alias("last_day"))
    return returning_customers(days, years).withColumnsRenamed({"first_period": "first_year", "second_period": "second_year"})


# -- orders to expect -----------------------------------------------------------------

def order_histories(t: Tables) -> DataFrame:
    """Per customer the repeat orders and the days from the first order to the last, and to the table's latest.

    Orders of one day count as one; they are merged first, so that a customer has
    no more rows than the calendar has days.
    """
    latest = F.broadcast(t.order_headers.agg(F.max("order_date").alias("latest")))
    return (t.order_headers.select("customer_number", "order_date").distinct().groupBy("customer_number")
            .agg((F.count(F.lit(1)) - 1).alias("repeat_orders"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
            .crossJoin(latest)
            .select("customer_number", "repeat_orders", F.datediff("last", "first").alias("recency_days"), F.datediff("latest", "first").alias("age_days")))


def _shapes(point: np.ndarray) -> tuple[float, float, float, float]:
    """Gamma shape and scale of the order rate and beta shapes of stopping, from a point of the search.

    The point holds the logarithms of the mean rate, of the gamma shape, of the odds to
    stop and of the sum of the beta shapes, so that customers who are all alike or never
    stop lie far out in one direction each.
    """
    rate, shape, odds, certainty = np.exp(point)
    return shape, shape / rate, certainty * odds / (1 + odds), certainty / (1 + odds)


def _stop_odds(x: np.ndarray, recency: np.ndarray, age: np.ndarray, shapes: tuple[float, float, float, float]) -> np.ndarray:
    """Logarithm of the odds that a customer stopped after its last order; nobody stops after the first one."""
    r, alpha, a, b = shapes
    odds = np.log(a) - np.log(b + np.maximum(x, 1) - 1) + (r + x) * np.log1p((age - recency) / (alpha + recency))
    return np.where(x > 0, odds, -np.inf)


def _log_likelihood(x: np.ndarray, recency: np.ndarray, age: np.ndarray, point: np.ndarray) -> np.ndarray:
    r, alpha, a, b = shapes = _shapes(point)
    earlier = np.arange(x.max())
    # Ratios of gamma functions, as sums over the orders.
    orders = np.concatenate([[0.0], np.cumsum(np.log(r + earlier) + np.log(b + earlier) - np.log(a + b + earlier))])
    return orders[x] - x * np.log(alpha + age) - r * np.log1p(age / alpha) + np.logaddexp(0, _stop_odds(x, recency, age, shapes))


def _likelihoods(histories: DataFrame) -> Callable[[list[np.ndarray]], np.ndarray]:
    """A function that gives the log-likelihood of all customers at each of some points, in one pass."""
    def at(points: list[np.ndarray]) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    x, recency, age, customers = (rows[c].to_numpy() for c in ("repeat_orders", "recency_days", "age_days", "customers"))
                    yield pd.DataFrame({"point": range(len(points)), "value": [float(customers @ _log_likelihood(x, recency, age, p)) for p in points]})
        sums = histories.mapInPandas(partial, "point int, value double").groupBy("point").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(sums)])
    return at


#: Bounds of the search; a likelihood that only grows towards a limit ends here, where predictions no longer change.
_LOWEST, _HIGHEST = np.array([-16.0, -7.0, -14.0, -7.0]), np.array([3.0, 12.0, 7.0, 12.0])
_STEP = 1e-3


def fit_activity(histories: DataFrame, mean_rate: float, turns: int = 60) -> np.ndarray:
    """The point at which ``histories`` (repeat_orders, recency_days, age_days, customers) are most likely.

    Each turn measures slope and curvature around the best point so far in one pass
    over the histories and tries steps of several lengths in a second one.
    """
    at = _likelihoods(histories)
    starts = [np.array([np.log(mean_rate * faster), *rest]) for faster, *rest in product((1, 3), (-1, 1, 3), (-6, -3, -1), (0, 3))]
    values = at(starts)
    best, value = starts[int(values.argmax())], values.max()
    units = np.eye(4) * _STEP
    pairs = list(combinations(range(4), 2))
    for _ in range(turns):
        around = [best + s * units[i] for i in range(4) for s in (1, -1)]
        around += [best + s * units[i] + u * units[j] for i, j in pairs for s in (1, -1) for u in (1, -1)]
        near = at([best, *around])
        sides = near[1:9].reshape(4, 2)
        slope = (sides[:, 0] - sides[:, 1]) / (2 * _STEP)
        bend = np.diag((sides.sum(axis=1) - 2 * near[0]) / _STEP ** 2)
        for (i, j), (pp, pm, mp, mm) in zip(pairs, near[9:].reshape(-1, 4)):
            bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * _STEP ** 2)
        sizes, axes = np.linalg.eigh(bend)
        sizes = np.abs(sizes) + 1e-12
        steps = [axes @ ((axes.T @ slope) / (sizes + damping * sizes.max())) for damping in (0, *10.0 ** np.arange(-8, 3))]
        tried = [np.clip(best + step * min(1, 3 / np.abs(step).max()), _LOWEST, _HIGHEST) for step in steps]
        values = at(tried)
        gain = values.max() - value
        if gain > 0:
            best, value = tried[int(values.argmax())], values.max()
        if gain < 1e-6:
            break
    return best


def _expected_orders(x: np.ndarray, age: np.ndarray, days: int, shapes: tuple[float, float, float, float]) -> np.ndarray:
    """Orders within ``days`` of a customer that is active now.

    The n-th order comes if the customer's rate yields n orders in time and it did not
    stop at any before; both chances are known, and their products are added up.
    """
    r, alpha, a, b = shapes
    share = days / (alpha + age + days)
    exactly = np.exp((r + x) * np.log1p(-share))
    more, staying, expected = 1 - exactly, np.ones(len(x)), np.zeros(len(x))
    order = 0
    while (open_ := more > 1e-10).any():
        expected += np.where(open_, more * staying, 0)
        staying = staying * (b + x + order) / (a + b + x + order)
        exactly = exactly * (r + x + order) / (order + 1) * share
        more = np.where(open_, more - exactly, 0)
        order += 1
    return expected


def customer_activity_model(t: Tables, days: int = 90) -> DataFrame:
    """Chance that each customer is still active, and its expected orders in the next ``days`` days.

    The model lets an active customer order at a rate of its own and stop for good after
    any repeat order with a chance of its own. How rates and chances are spread over
    customers is fitted to all histories, grouped by equal ones. If no customer ever
    came back, all count as active and no orders are expected.
    """
    checkpoint_root(t.order_headers.sparkSession)
    customers = order_histories(t)
    histories = customers.groupBy("repeat_orders", "recency_days", "age_days").agg(F.count(F.lit(1)).alias("customers")).checkpoint()
    orders, age = histories.agg(F.sum(F.col("repeat_orders") * F.col("customers")), F.sum(F.col("age_days") * F.col("customers"))).first()
    if not orders:
        return customers.select("*", F.lit(1.0).alias("active_probability"), F.lit(0.0).alias("expected_orders"))
    shapes = _shapes(fit_activity(histories, orders / age))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, recency, age = (rows[c].to_numpy() for c in ("repeat_orders", "recency_days", "age_days"))
            active = np.exp(-np.logaddexp(0, _stop_odds(x, recency, age, shapes)))
            yield rows.assign(active_probability=active, expected_orders=active * _expected_orders(x, age, days, shapes))

    return customers.mapInPandas(predict, "customer_number bigint, repeat_orders bigint, recency_days int, age_days int, "
                                          "active_probability double, expected_orders double")

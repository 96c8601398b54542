"""Large tables are neither sent whole to every machine nor held twice in the memory of a task."""

from __future__ import annotations

import re

import pytest

from cashlane.plans import baskets, preparation, sales
from cashlane.sources.tables import SCHEMAS, read_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return read_tables(spark, path)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("report", [
                                    preparation.data_quality_profile])
def test_customers_are_not_broadcast(tables, capsys, report):
    assert re.search(r"ShuffledHashJoin \[customer_number#\d+L\]", _plan(report(tables), capsys))


@pytest.mark.parametrize("report", [sales.product_line_monthly_growth, sales.product_line_price_drift,
                                     baskets.baskets])
def test_order_lines_are_not_sorted_to_meet_their_orders(tables, capsys, report):
    plan = _plan(report(tables), capsys)
    assert re.search(r"ShuffledHashJoin \[order_number#\d+L\]", plan) and "SortMergeJoin [order_number" not in plan


@pytest.mark.parametrize("report", [preparation.duplicate_line_rows, preparation.data_quality_profile])
def test_rows_are_compared_in_small_parts(tables, capsys, report):
    assert re.search(r"hashpartitioning\(order_number#\d+L, \d+\), REPARTITION_BY_NUM", _plan(report(tables), capsys))


@pytest.mark.parametrize("report", [baskets.baskets, baskets.product_pair_affinity])
def test_orders_are_paired_in_small_parts(tables, capsys, report):
    assert re.search(r"hashpartitioning\(order_number#\d+L, \d+\), REPARTITION_BY_NUM", _plan(report(tables), capsys))

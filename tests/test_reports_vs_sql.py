"""Every report with reference SQL agrees with it on the sample tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from cashlane import jobs
from cashlane.oracles import ORACLE_SQL
from compare import assert_same_rows

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), sf_small, ORACLE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLE_SQL[name])

"""Each query against its DuckDB reference statement, on the smallest tables
and on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from churnlens.catalog import JOBS
from churnlens.operators.sql import available, reference_sql
from conftest import assert_same, data_root

# Jobs whose statement is checked on every folder; the slow stream jobs run once.
CHECKED = [n for n in available() if n in JOBS]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sf0001(spark, sf0001, name):
    assert_same(JOBS[name](spark, sf0001), sf0001, reference_sql(name))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_odd(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))

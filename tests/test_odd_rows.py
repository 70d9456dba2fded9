"""Tables and reports over the odd copy of the landed tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_for
from pricelens.plans import  reports
from pricelens.plans.layers import PriceModel
from pricelens.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.fixture(scope="module")
def duck(odd):
    return duck_for(odd)


@pytest.mark.parametrize("attr, sql", [("silver_prices", "silver_prices"), ("silver_index", "silver_index"),
                                       ("rate_history", "rate_history"), ("dim_market", "dim_market"),
                                       ("fact", "fact_prices")])
def test_layers_on_odd_rows(spark, odd, duck, attr, sql):
    assert_same_rows(getattr(PriceModel.from_source(spark, odd), attr), duck, reference_sql(sql))

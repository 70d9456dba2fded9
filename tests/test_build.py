"""The cleaned and modelled tables match their reference SQL over the landed test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, duck_for
from pricelens.plans.layers import PriceModel
from pricelens.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def model(spark, sf):
    return PriceModel.from_source(spark, sf)


@pytest.fixture(scope="module")
def duck(sf):
    return duck_for(sf)


LAYERS = {
    "silver_prices": "silver_prices",
    "bronze_index": "bronze_index",
    "silver_index": "silver_index",
    "food_index": "food_index",
    "rate_history": "rate_history",
    "silver_rates": "silver_rates",
    "dim_region": "dim_region",
    "dim_commodity": "dim_commodity",
    "dim_market": "dim_market",
    "dim_date": "dim_date",
    "fact": "fact_prices",
}


@pytest.mark.parametrize("attr", sorted(LAYERS))
def test_layer_matches_reference(model, duck, attr):
    assert_same_rows(getattr(model, attr), duck, reference_sql(LAYERS[attr]))


def test_fact_fans_out_over_duplicate_dimension_keys(model):
    # A commodity filed under two categories duplicates its fact rows.
    assert model.fact.count() > model.silver_prices.count()

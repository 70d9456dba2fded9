"""Unit-normalized prices and the late-arrival profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from pricelens.plans import units
from pricelens.plans.reference_sql import reference_sql


@pytest.mark.parametrize("unit, base, qty", [("KG", "KG", 1.0), ("50 KG", "KG", 50.0), ("155 G", "KG", 0.155),
                                             ("350 ML", "L", 0.35), ("L", "L", 1.0), ("PIECE", None, None),
                                             (None, None, None), ("1.5 KG", "KG", 1.5)])
def test_base_unit(spark, unit, base, qty):
    b, q = units.base_unit(F.col("u"))
    row = spark.createDataFrame([(unit,)], "u string").select(b.alias("b"), q.alias("q")).first()
    assert row["b"] == base and (row["q"] == pytest.approx(qty) if qty is not None else row["q"] is None)


@pytest.mark.parametrize("name", ["price_per_base_unit", "late_arrival_profile"])
def test_unit_views_match_reference(spark, sf, name):
    assert_same_rows(getattr(units, name)(spark, sf), duck_for(sf), reference_sql(name))


def test_late_rows_exist_in_landed_files(spark, sf):
    profile = units.late_arrival_profile(spark, sf)
    assert profile.agg(F.sum("late_rows")).first()[0] > 0

"""Numbers and titles read from text; the texts are made up for these tests."""

from __future__ import annotations

from pricelens.functions.text import parse_number, title_words
from pricelens.plans.layers import silver_prices
from pricelens.sources.tables import read_landed


def test_short_paths_keep_numbers_and_titles(spark):
    numbers = {"12": 12.0, "-0.5": -0.5, " 12.50 ": 12.5, "12\n": 12.0, "+3": 3.0, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "1e999": None,
               "-1e999": None, "9" * 400: None, "NaN": None, "12d": None, "1,5": None, "": None, "--1": None, "123456789012345678": 123456789012345678.0}
    rows = spark.createDataFrame([(k,) for k in numbers], "t string")
    assert {r.t: r.n for r in rows.select("t", parse_number("t").alias("n")).collect()} == numbers
    titles = {"non-food": "Non-food", "MEAT, fish  and EGGS": "Meat, Fish  And Eggs", "ñora\tBEAN": "Ñora\tBean", "a\nb c": "A\nB C", "": ""}
    rows = spark.createDataFrame([(k,) for k in titles], "t string")
    assert {r.t: r.n for r in rows.select("t", title_words("t").alias("n")).collect()} == titles


def test_price_cleaning_is_compiled(spark, small):
    """The JVM interprets methods of more than 8000 bytes, several times slower; cleaning must keep clear of that."""
    plan = silver_prices(read_landed(spark, small, "price_rows"))._jdf.queryExecution().debug().codegenToSeq()
    assert 0 < max(plan.apply(k)._3().maxMethodCodeSize() for k in range(plan.size())) < 7000

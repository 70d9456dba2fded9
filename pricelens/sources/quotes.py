"""Live exchange-rate quotes landed as JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON numbers.
_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def json_number(payload: Column | str, path: str) -> Column:
    """The JSON number at ``path`` of a payload as a double.

    NULL when the payload is NULL or not valid JSON, the path is absent, or the
    value there is not a JSON number (a string such as ``"n/a"`` or ``"55.1"``).
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    value = F.try_variant_get(F.try_parse_json(p), path, "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.isin(_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(F.try_parse_json(p), path, "double"))


def quote_rates(quotes: DataFrame, base: str = "usd", quote: str = "php") -> DataFrame:
    """Valid quotes as ``(quote_id, fetched_at, year, month, rate)``, the month being that of the fetch."""
    rate = json_number("payload", f"$.{base}.{quote}")
    return quotes.select("quote_id", "fetched_at", rate.alias("rate")) \
        .filter(F.col("rate").isNotNull() & F.col("fetched_at").isNotNull()) \
        .select("quote_id", "fetched_at", F.year("fetched_at").cast("int").alias("year"),
                F.month("fetched_at").cast("int").alias("month"), "rate")


def first_quote_per_month(rates: DataFrame) -> DataFrame:
    """The earliest quote of each month by fetch time, then smallest id; a repeated fetch counts once."""
    first = F.min(F.struct("fetched_at", "quote_id", "rate")).alias("q")
    return rates.groupBy("year", "month").agg(first).select("year", "month", "q.fetched_at", "q.quote_id", "q.rate")

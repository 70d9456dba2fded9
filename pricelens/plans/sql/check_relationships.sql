-- needs: fact_prices, dim_region, dim_commodity, dim_market, dim_date
-- NULL and orphan dimension keys of the fact.
SELECT key_column, null_rows, orphan_rows, orphan_rows = 0 AS passed FROM (
SELECT 'region_key' AS key_column, count(*) FILTER (WHERE region_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE region_key IS NOT NULL AND region_key NOT IN (SELECT region_key FROM dim_region WHERE region_key IS NOT NULL)) AS orphan_rows
FROM fact_prices
UNION ALL
SELECT 'commodity_key', count(*) FILTER (WHERE commodity_key IS NULL),
       count(*) FILTER (WHERE commodity_key IS NOT NULL AND commodity_key NOT IN (SELECT commodity_key FROM dim_commodity WHERE commodity_key IS NOT NULL))
FROM fact_prices
UNION ALL
SELECT 'market_key', count(*) FILTER (WHERE market_key IS NULL),
       count(*) FILTER (WHERE market_key IS NOT NULL AND market_key NOT IN (SELECT market_key FROM dim_market WHERE market_key IS NOT NULL))
FROM fact_prices
UNION ALL
SELECT 'date_key', count(*) FILTER (WHERE date_key IS NULL),
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL))
FROM fact_prices
)

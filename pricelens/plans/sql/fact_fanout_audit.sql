-- needs: silver_prices, dim_region, dim_commodity, dim_market, dim_date, food_index, silver_rates, fact_prices
-- Lookup keys with several rows and the silver rows they touch.
WITH dr AS (SELECT region_name AS a FROM dim_region WHERE region_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dc AS (SELECT commodity_name AS a, unit AS b FROM dim_commodity WHERE commodity_name IS NOT NULL AND unit IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
dm AS (SELECT market_name AS a, region_name AS b FROM dim_market WHERE market_name IS NOT NULL AND region_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
dd AS (SELECT year AS a, month AS b FROM dim_date WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
df AS (SELECT region_name AS a, cpi_year AS b, cpi_month_num AS c FROM food_index WHERE region_name IS NOT NULL AND cpi_year IS NOT NULL AND cpi_month_num IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1),
dx AS (SELECT rate_year AS a, rate_month AS b FROM silver_rates WHERE rate_year IS NOT NULL AND rate_month IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT 'all' AS lookup, CAST(NULL AS BIGINT) AS duplicate_keys,
       (SELECT count(*) FROM fact_prices) - (SELECT count(*) FROM silver_prices) AS affected_rows
UNION ALL SELECT 'region', (SELECT count(*) FROM dr), (SELECT count(*) FROM silver_prices s JOIN dr ON s.region_name = dr.a)
UNION ALL SELECT 'commodity', (SELECT count(*) FROM dc), (SELECT count(*) FROM silver_prices s JOIN dc ON s.commodity_name = dc.a AND s.unit = dc.b)
UNION ALL SELECT 'market', (SELECT count(*) FROM dm), (SELECT count(*) FROM silver_prices s JOIN dm ON s.market_name = dm.a AND s.region_name = dm.b)
UNION ALL SELECT 'date', (SELECT count(*) FROM dd), (SELECT count(*) FROM silver_prices s JOIN dd ON s.price_year = dd.a AND s.price_month = dd.b)
UNION ALL SELECT 'food_index', (SELECT count(*) FROM df), (SELECT count(*) FROM silver_prices s JOIN df ON s.region_name = df.a AND s.price_year = df.b AND s.price_month = df.c)
UNION ALL SELECT 'rate', (SELECT count(*) FROM dx), (SELECT count(*) FROM silver_prices s JOIN dx ON s.price_year = dx.a AND s.price_month = dx.b)

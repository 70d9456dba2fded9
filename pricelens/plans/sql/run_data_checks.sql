-- needs: silver_prices, silver_index, dim_region, dim_commodity, dim_market, dim_date, fact_prices
-- The twenty declared not-NULL and uniqueness checks.
WITH checks AS (
    SELECT 'silver_prices' AS table_name, 'price_date' AS column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM silver_prices WHERE price_date IS NULL) AS failures
    UNION ALL SELECT 'silver_prices', 'region_name', 'not_null', (SELECT count(*) FROM silver_prices WHERE region_name IS NULL)
    UNION ALL SELECT 'silver_prices', 'commodity_name', 'not_null', (SELECT count(*) FROM silver_prices WHERE commodity_name IS NULL)
    UNION ALL SELECT 'silver_prices', 'price_php', 'not_null', (SELECT count(*) FROM silver_prices WHERE price_php IS NULL)
    UNION ALL SELECT 'silver_index', 'region_name', 'not_null', (SELECT count(*) FROM silver_index WHERE region_name IS NULL)
    UNION ALL SELECT 'silver_index', 'cpi_year', 'not_null', (SELECT count(*) FROM silver_index WHERE cpi_year IS NULL)
    UNION ALL SELECT 'silver_index', 'cpi_value', 'not_null', (SELECT count(*) FROM silver_index WHERE cpi_value IS NULL)
    UNION ALL SELECT 'dim_region', 'region_key', 'not_null', (SELECT count(*) FROM dim_region WHERE region_key IS NULL)
    UNION ALL SELECT 'dim_region', 'region_key', 'unique',
        (SELECT count(*) FROM (SELECT region_key FROM dim_region WHERE region_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_region', 'region_name', 'not_null', (SELECT count(*) FROM dim_region WHERE region_name IS NULL)
    UNION ALL SELECT 'dim_region', 'region_name', 'unique',
        (SELECT count(*) FROM (SELECT region_name FROM dim_region WHERE region_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_commodity', 'commodity_key', 'not_null', (SELECT count(*) FROM dim_commodity WHERE commodity_key IS NULL)
    UNION ALL SELECT 'dim_commodity', 'commodity_key', 'unique',
        (SELECT count(*) FROM (SELECT commodity_key FROM dim_commodity WHERE commodity_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_market', 'market_key', 'not_null', (SELECT count(*) FROM dim_market WHERE market_key IS NULL)
    UNION ALL SELECT 'dim_market', 'market_key', 'unique',
        (SELECT count(*) FROM (SELECT market_key FROM dim_market WHERE market_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_key', 'not_null', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
    UNION ALL SELECT 'dim_date', 'date_key', 'unique',
        (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_prices', 'price_php', 'not_null', (SELECT count(*) FROM fact_prices WHERE price_php IS NULL)
    UNION ALL SELECT 'fact_prices', 'region_name', 'not_null', (SELECT count(*) FROM fact_prices WHERE region_name IS NULL)
    UNION ALL SELECT 'fact_prices', 'price_date', 'not_null', (SELECT count(*) FROM fact_prices WHERE price_date IS NULL)
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks

-- needs: silver_prices
-- Distinct market attributes, keyed by hash of market and region.
SELECT md5(concat_ws('-', coalesce(CAST(market_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(region_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS market_key,
       market_name, region_name, province_name, latitude, longitude
FROM (SELECT DISTINCT market_name, region_name, province_name, latitude, longitude
      FROM silver_prices WHERE market_name IS NOT NULL)

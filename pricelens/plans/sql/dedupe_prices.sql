-- needs: silver_prices
-- One row per observation key (NULLs equal); the smallest price of the group is kept.
SELECT price_date, market_name, region_name, commodity_name, unit, price_type, min(price_php) AS price_php,
       count(*) AS rows_in_group
FROM silver_prices GROUP BY price_date, market_name, region_name, commodity_name, unit, price_type

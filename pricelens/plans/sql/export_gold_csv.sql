-- needs: fact_prices
-- The fact as exported for analysis, the rate under the name the analyses read.
SELECT region_key, commodity_key, market_key, date_key, price_date, price_year, price_month, region_name,
       island_group, market_name, province_name, commodity_name, commodity_category, unit, price_type, price_php,
       price_usd, price_usd_current_rate, current_usd_php_rate AS monthly_bsp_rate, regional_food_cpi,
       price_to_cpi_ratio
FROM fact_prices

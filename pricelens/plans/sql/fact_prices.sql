-- needs: silver_prices, dim_region, dim_commodity, dim_market, dim_date, food_index, silver_rates
-- Price fact with dimension keys, rate, converted price, food index and ratio (created_at left out).
SELECT r.region_key, c.commodity_key, m.market_key, d.date_key,
       s.price_date, s.price_year, s.price_month, s.region_name, s.island_group, s.market_name, s.province_name,
       s.commodity_name, s.commodity_category, s.unit, s.price_type, s.price_php, s.price_usd,
       CASE WHEN x.usd_php_rate IS NULL OR x.usd_php_rate = 0 THEN s.price_usd
            ELSE s.price_php / x.usd_php_rate END AS price_usd_current_rate,
       x.usd_php_rate AS current_usd_php_rate,
       f.avg_food_cpi AS regional_food_cpi,
       CASE WHEN f.avg_food_cpi > 0 THEN round(s.price_php / f.avg_food_cpi * 100, 4) END AS price_to_cpi_ratio
FROM silver_prices s
LEFT JOIN dim_region r ON s.region_name = r.region_name
LEFT JOIN dim_commodity c ON s.commodity_name = c.commodity_name AND s.unit = c.unit
LEFT JOIN dim_market m ON s.market_name = m.market_name AND s.region_name = m.region_name
LEFT JOIN dim_date d ON s.price_year = d.year AND s.price_month = d.month
LEFT JOIN food_index f ON s.region_name = f.region_name AND s.price_year = f.cpi_year
                      AND s.price_month = f.cpi_month_num
LEFT JOIN silver_rates x ON s.price_year = x.rate_year AND s.price_month = x.rate_month

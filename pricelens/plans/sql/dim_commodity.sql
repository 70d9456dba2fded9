-- needs: silver_prices
-- Distinct (name, category, unit), keyed by hash of name and unit.
SELECT md5(concat_ws('-', coalesce(CAST(commodity_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(unit AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS commodity_key,
       commodity_name, commodity_category, unit
FROM (SELECT DISTINCT commodity_name, commodity_category, unit FROM silver_prices WHERE commodity_name IS NOT NULL)

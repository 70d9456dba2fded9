-- needs: analysis_rows
SELECT price_date, price_year, region_name, island_group, market_name, commodity_name, unit, price_php,
       regional_food_cpi, price_php - regional_food_cpi AS inflation_gap
FROM analysis_rows WHERE regional_food_cpi IS NOT NULL

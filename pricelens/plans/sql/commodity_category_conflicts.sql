-- needs: silver_prices
-- Commodities filed under several categories (a NULL category counts as one) and the fact rows that adds.
WITH per AS (
    SELECT commodity_name, unit, count(DISTINCT commodity_category)
               + CASE WHEN count(*) FILTER (WHERE commodity_category IS NULL) > 0 THEN 1 ELSE 0 END AS dimension_rows,
           count(*) AS silver_rows
    FROM silver_prices WHERE commodity_name IS NOT NULL AND unit IS NOT NULL GROUP BY commodity_name, unit
)
SELECT commodity_name, unit, dimension_rows, silver_rows, silver_rows * (dimension_rows - 1) AS extra_fact_rows
FROM per WHERE dimension_rows > 1

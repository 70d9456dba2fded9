-- needs: inflation_gap_rows, inflation_gap_by_region
WITH chosen AS (
    SELECT region_name FROM inflation_gap_by_region ORDER BY abs(mean_gap) DESC, region_name LIMIT 5
)
SELECT price_date, region_name, avg(inflation_gap) AS mean_gap, count(*) AS n_rows
FROM inflation_gap_rows WHERE region_name IN (SELECT region_name FROM chosen) AND price_date IS NOT NULL
GROUP BY price_date, region_name

-- needs: analysis_rows
SELECT region_name, avg(price_php) AS mean_price_php, count(*) AS n_rows
FROM analysis_rows WHERE region_name IS NOT NULL GROUP BY region_name

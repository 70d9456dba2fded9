-- needs: inflation_gap_rows
SELECT region_name, avg(inflation_gap) AS mean_gap, count(*) AS n_rows
FROM inflation_gap_rows WHERE region_name IS NOT NULL GROUP BY region_name

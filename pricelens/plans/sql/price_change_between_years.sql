-- needs: fact_prices
WITH m AS (
    SELECT avg(price_php) FILTER (WHERE price_year = 2018) AS start_mean,
           avg(price_php) FILTER (WHERE price_year = 2023) AS end_mean
    FROM fact_prices
)
SELECT 2018 AS start_year, 2023 AS end_year, start_mean, end_mean,
       CASE WHEN start_mean <> 0 THEN (end_mean / start_mean - 1) * 100 END AS pct_change
FROM m

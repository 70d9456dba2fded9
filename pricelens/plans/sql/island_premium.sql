-- needs: analysis_rows
WITH m AS (
    SELECT avg(price_php) FILTER (WHERE island_group = 'Luzon') AS mean_a,
           avg(price_php) FILTER (WHERE island_group = 'Mindanao') AS mean_b
    FROM analysis_rows
)
SELECT 'Luzon' AS group_a, 'Mindanao' AS group_b, mean_a, mean_b,
       CASE WHEN mean_b <> 0 THEN (mean_a / mean_b - 1) * 100 END AS premium_pct
FROM m

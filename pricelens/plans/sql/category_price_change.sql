-- needs: category_monthly_trend
WITH m AS (
    SELECT commodity_category,
           avg(mean_price_php) FILTER (WHERE year(price_date) = 2018) AS start_mean,
           avg(mean_price_php) FILTER (WHERE year(price_date) = 2023) AS end_mean
    FROM category_monthly_trend GROUP BY commodity_category
)
SELECT commodity_category, start_mean, end_mean,
       CASE WHEN start_mean <> 0 THEN (end_mean / start_mean - 1) * 100 END AS pct_change
FROM m

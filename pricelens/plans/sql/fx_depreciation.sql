-- needs: national_monthly_series
WITH s AS (SELECT * FROM national_monthly_series WHERE fx_rate IS NOT NULL),
m AS (
    SELECT min(price_date) AS first_date, arg_min(fx_rate, price_date) AS first_rate,
           max(price_date) AS last_date, arg_max(fx_rate, price_date) AS last_rate,
           min(fx_rate) AS min_rate, max(fx_rate) AS max_rate
    FROM s
)
SELECT first_date, first_rate, last_date, last_rate,
       CASE WHEN first_rate <> 0 THEN (last_rate / first_rate - 1) * 100 END AS pct_change, min_rate, max_rate
FROM m

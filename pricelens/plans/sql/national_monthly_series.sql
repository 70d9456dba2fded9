-- needs: analysis_rows
SELECT price_date, avg(price_php) AS avg_price_php, min(current_usd_php_rate) AS fx_rate, count(*) AS n_rows
FROM analysis_rows WHERE current_usd_php_rate IS NOT NULL AND price_date IS NOT NULL GROUP BY price_date

-- needs: analysis_rows
SELECT price_date AS ds, avg(price_php) AS y, min(current_usd_php_rate) AS bsp_rate
FROM analysis_rows WHERE commodity_name = 'Rice (well-milled, local)' AND price_date IS NOT NULL
GROUP BY price_date

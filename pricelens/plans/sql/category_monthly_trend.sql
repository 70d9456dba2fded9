-- needs: analysis_rows
SELECT price_date, commodity_category, avg(price_php) AS mean_price_php, count(*) AS n_rows
FROM analysis_rows WHERE price_date IS NOT NULL AND commodity_category IS NOT NULL
GROUP BY price_date, commodity_category

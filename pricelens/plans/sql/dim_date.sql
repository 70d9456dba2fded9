-- needs: silver_prices
-- Observed price months with full month name and quarter, keyed by hash.
SELECT md5(concat_ws('-', CAST(year AS VARCHAR), CAST(month AS VARCHAR))) AS date_key, year, month,
       strftime(make_date(year, month, 1), '%B') AS month_name,
       'Q' || CAST(quarter(make_date(year, month, 1)) AS VARCHAR) AS quarter
FROM (SELECT DISTINCT price_year AS year, price_month AS month FROM silver_prices
      WHERE price_year IS NOT NULL AND price_month IS NOT NULL)

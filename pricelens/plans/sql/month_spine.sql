-- needs: silver_prices
-- Every calendar month from the first to the last priced month with its row count.
WITH per AS (
    SELECT date_trunc('month', price_date)::DATE AS month_date, count(*) AS price_rows
    FROM silver_prices WHERE price_date IS NOT NULL GROUP BY 1
), cal AS (
    SELECT unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date FROM per
)
SELECT c.month_date, CAST(year(c.month_date) AS INTEGER) AS year, CAST(month(c.month_date) AS INTEGER) AS month,
       coalesce(p.price_rows, 0) AS price_rows, coalesce(p.price_rows, 0) > 0 AS observed
FROM cal c LEFT JOIN per p USING (month_date)

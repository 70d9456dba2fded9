-- needs: national_monthly_series
-- Rate k series rows earlier paired with the national mean price, lags 0 to 6.
WITH s AS (SELECT *, row_number() OVER (ORDER BY price_date) AS pos FROM national_monthly_series),
lags AS (SELECT unnest(range(0, 7)) AS lag)
SELECT l.lag, b.price_date, a.fx_rate AS x_lag, b.avg_price_php AS y
FROM lags l JOIN s a ON true JOIN s b ON b.pos = a.pos + l.lag

-- needs: national_monthly_series
-- Rate of the month exactly k months earlier paired with the national mean price, lags 0 to 6.
WITH s AS (SELECT *, date_trunc('month', price_date)::DATE AS slot FROM national_monthly_series),
lags AS (SELECT unnest(range(0, 7)) AS lag)
SELECT l.lag, b.price_date, a.fx_rate AS x_lag, b.avg_price_php AS y
FROM lags l JOIN s a ON true JOIN s b ON b.slot = (a.slot + to_months(CAST(l.lag AS INTEGER)))::DATE

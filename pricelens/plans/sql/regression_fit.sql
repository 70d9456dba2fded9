-- needs: lag_pairs_rows, lagged_fx_regression
-- Fitted price from the one-row-lagged rate, with r2 and mean absolute error.
WITH p AS (SELECT * FROM lag_pairs_rows WHERE lag = 1 AND x_lag IS NOT NULL AND y IS NOT NULL),
c AS (SELECT * FROM lagged_fx_regression WHERE lag = 1 AND slope IS NOT NULL),
f AS (SELECT p.price_date, p.x_lag, p.y, c.intercept + c.slope * p.x_lag AS fitted, c.r2 FROM p JOIN c ON true)
SELECT price_date, x_lag AS lagged_fx_rate, y AS avg_price_php, fitted, r2,
       avg(abs(y - fitted)) OVER () AS mae
FROM f

-- needs: lag_pairs_rows
-- Least-squares line of price on the lagged rate, lags 0 to 3.
WITH g AS (
    SELECT lag, count(*) AS n, covar_pop(x_lag, y) AS cov, var_pop(x_lag) AS vx, var_pop(y) AS vy,
           avg(x_lag) AS mx, avg(y) AS my
    FROM lag_pairs_rows WHERE lag <= 3 AND x_lag IS NOT NULL AND y IS NOT NULL GROUP BY lag
), f AS (
    SELECT lag, n, CASE WHEN n >= 2 AND vx > 0 THEN cov / vx END AS slope, cov, vx, vy, mx, my FROM g
)
SELECT CAST(l.lag AS INTEGER) AS lag, coalesce(f.n, 0) AS n, f.slope, f.my - f.slope * f.mx AS intercept,
       CASE WHEN f.slope IS NOT NULL AND f.vy > 0 THEN f.cov * f.cov / (f.vx * f.vy) END AS r2
FROM (SELECT unnest(range(0, 4)) AS lag) l LEFT JOIN f ON l.lag = f.lag

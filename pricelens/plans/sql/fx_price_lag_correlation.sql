-- needs: lag_pairs_rows
-- Pearson test per lag of the lagged pairs.
WITH g AS (
    SELECT lag, count(*) AS n, covar_pop(x_lag, y) AS cov, var_pop(x_lag) AS vx, var_pop(y) AS vy
    FROM lag_pairs_rows WHERE x_lag IS NOT NULL AND y IS NOT NULL GROUP BY lag
), r AS (
    SELECT lag, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS r
    FROM g
), t AS (
    SELECT lag, n, r, abs(r) AS a, 1 - r * r AS c, n - 2 AS v FROM r
), p AS (
    SELECT lag, n, r,
           CASE WHEN r IS NULL THEN NULL
                WHEN a >= 1 THEN 0.0
                WHEN v % 2 = 0 THEN 1 - a * list_sum(list_transform(range(0, v // 2),
                    lambda j: exp(lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4) + j * ln(c))))
                ELSE 1 - (2 / pi()) * (asin(a) + CASE WHEN v > 1 THEN a * sqrt(c) * list_sum(list_transform(
                    range(0, (v - 1) // 2),
                    lambda j: exp(j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2) + j * ln(c)))) ELSE 0 END)
           END AS p
    FROM t
), tested AS (SELECT lag, n, r, greatest(0.0, least(1.0, p)) AS p, greatest(0.0, least(1.0, p)) < 0.05 AS significant FROM p)
SELECT CAST(l.lag AS INTEGER) AS lag, coalesce(t.n, 0) AS n, t.r, t.p, t.significant
FROM (SELECT unnest(range(0, 7)) AS lag) l LEFT JOIN tested t ON l.lag = t.lag

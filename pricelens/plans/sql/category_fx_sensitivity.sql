-- needs: analysis_rows
-- Same-month Pearson test per series with at least twelve points.
WITH series AS (
    SELECT commodity_category, price_date, avg(price_php) AS avg_price_php, min(current_usd_php_rate) AS fx_rate
    FROM analysis_rows WHERE current_usd_php_rate IS NOT NULL AND price_date IS NOT NULL AND commodity_category IS NOT NULL
    GROUP BY commodity_category, price_date
), kept AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY commodity_category) AS points FROM series) WHERE points >= 12
), g AS (
    SELECT commodity_category, count(*) AS n, covar_pop(fx_rate, avg_price_php) AS cov, var_pop(fx_rate) AS vx, var_pop(avg_price_php) AS vy
    FROM kept WHERE fx_rate IS NOT NULL AND avg_price_php IS NOT NULL GROUP BY commodity_category
), r AS (
    SELECT commodity_category, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS r
    FROM g
), t AS (
    SELECT commodity_category, n, r, abs(r) AS a, 1 - r * r AS c, n - 2 AS v FROM r
), p AS (
    SELECT commodity_category, n, r,
           CASE WHEN r IS NULL THEN NULL
                WHEN a >= 1 THEN 0.0
                WHEN v % 2 = 0 THEN 1 - a * list_sum(list_transform(range(0, v // 2),
                    lambda j: exp(lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4) + j * ln(c))))
                ELSE 1 - (2 / pi()) * (asin(a) + CASE WHEN v > 1 THEN a * sqrt(c) * list_sum(list_transform(
                    range(0, (v - 1) // 2),
                    lambda j: exp(j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2) + j * ln(c)))) ELSE 0 END)
           END AS p
    FROM t
)
SELECT commodity_category, n, r, greatest(0.0, least(1.0, p)) AS p, greatest(0.0, least(1.0, p)) < 0.05 AS significant FROM p

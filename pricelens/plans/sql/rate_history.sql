-- Rate history plus months that only a valid live quote covers; the earliest quote of a month wins.
WITH parsed AS (
    SELECT quote_id, fetched_at,
           CASE WHEN json_valid(payload) AND json_type(payload, '$.usd.php') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(payload, '$.usd.php') AS DOUBLE) END AS rate
    FROM fx_quotes
), firsts AS (
    SELECT CAST(year(fetched_at) AS INTEGER) AS year, CAST(month(fetched_at) AS INTEGER) AS month,
           arg_min(rate, (fetched_at, quote_id)) AS rate
    FROM parsed WHERE rate IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY 1, 2
), fresh AS (
    SELECT f.* FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM fx_history h WHERE h.year = f.year AND h.month = f.month)
)
SELECT month_date, year, month, month_name, usd_php_rate, num_trading_days, source FROM fx_history
UNION ALL
SELECT make_date(year, month, 1) AS month_date, year, month, strftime(make_date(year, month, 1), '%b') AS month_name,
       round_even(rate, 4) AS usd_php_rate, 1 AS num_trading_days, 'bsp_live_api' AS source
FROM fresh

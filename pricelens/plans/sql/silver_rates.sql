-- needs: rate_history
-- Typed monthly rates with a month and a rate (created_at left out).
SELECT month_date AS rate_month_date, CAST(year AS INTEGER) AS rate_year, CAST(month AS INTEGER) AS rate_month,
       regexp_replace(month_name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS rate_month_name,
       CAST(usd_php_rate AS DOUBLE) AS usd_php_rate, CAST(num_trading_days AS INTEGER) AS num_trading_days,
       regexp_replace(source, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS data_source
FROM rate_history
WHERE month_date IS NOT NULL AND usd_php_rate IS NOT NULL

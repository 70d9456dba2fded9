-- needs: bronze_prices
-- Kept price lines per delivery month and how many belong to earlier months.
WITH kept AS (
    SELECT CAST(regexp_extract(source_file, '_([0-9]{6})_', 1) AS INTEGER) AS delivery,
           CAST(obs_date AS DATE) AS d
    FROM bronze_prices
    WHERE obs_date IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(obs_date AS DATE) IS NOT NULL
      AND CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'),
                                      '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(regexp_replace(value, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS DOUBLE) END > 0
), lagged AS (
    SELECT delivery, CAST((delivery // 100) * 12 + delivery % 100 - (year(d) * 12 + month(d)) AS INTEGER) AS lag
    FROM kept WHERE delivery IS NOT NULL
)
SELECT delivery AS delivery_month, count(*) AS kept_rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       count(*) FILTER (WHERE lag > 0) * 100.0 / count(*) AS late_pct, max(lag) AS max_months_late,
       avg(lag) FILTER (WHERE lag > 0) AS mean_months_late
FROM lagged GROUP BY delivery

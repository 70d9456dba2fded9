-- needs: bronze_prices
-- Landed price lines that cleaning rejects, with the first reason that applies.
WITH typed AS (
    SELECT *, regexp_replace(coalesce(value, ''), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS text FROM bronze_prices
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(text AS DOUBLE) END AS price
    FROM typed
), judged AS (
    SELECT *, CASE WHEN obs_date IS NULL THEN 'missing date' WHEN text = '' THEN 'missing price'
                   WHEN price IS NULL OR isinf(price) THEN 'unreadable price' WHEN price <= 0 THEN 'price not positive' END AS reason
    FROM parsed
)
SELECT source_file, line_no, obs_date, adm1_name, market_name, item_name, item_unit, value, reason FROM judged WHERE reason IS NOT NULL

-- needs: bronze_prices, price_regions
-- Typed, standardized price lines with a date and a positive price (created_at left out).
WITH typed AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(value, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(obs_date AS DATE) END AS d
    FROM bronze_prices b
    WHERE obs_date IS NOT NULL
), kept AS (
    SELECT * FROM typed WHERE price > 0
)
SELECT d AS price_date,
       CAST(year(d) AS INTEGER) AS price_year,
       CAST(month(d) AS INTEGER) AS price_month,
       r.region_name,
       r.island_group,
       regexp_replace(adm2_name, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g') AS province_name,
       regexp_replace(market_name, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g') AS market_name,
       CASE WHEN regexp_full_match(regexp_replace(geo_lat, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(geo_lat, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(regexp_replace(geo_lon, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(geo_lon, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS DOUBLE) END AS longitude,
       array_to_string(list_transform(
           string_split(lower(regexp_replace(item_type, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g')), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS commodity_category,
       regexp_replace(item_name, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g') AS commodity_name,
       upper(regexp_replace(item_unit, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g')) AS unit,
       array_to_string(list_transform(
           string_split(lower(regexp_replace(item_price_type, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g')), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS price_type,
       price AS price_php,
       CASE WHEN regexp_full_match(regexp_replace(value_usd, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(value_usd, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS DOUBLE) END AS price_usd
FROM kept k
LEFT JOIN price_regions r ON k.adm1_name IS NOT DISTINCT FROM r.raw_label

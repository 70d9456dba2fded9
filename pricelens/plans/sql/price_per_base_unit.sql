-- needs: analysis_rows
-- Mean price per commodity and unit, and per kilogram or litre where the unit states a mass or volume.
WITH per AS (
    SELECT commodity_name, unit, count(*) AS n_rows, avg(price_php) AS mean_price_php
    FROM analysis_rows WHERE commodity_name IS NOT NULL GROUP BY commodity_name, unit
), parsed AS (
    SELECT *, regexp_extract(unit, '^([0-9]+(?:\.[0-9]+)?)?\s*(KG|G|L|ML)$', 1) AS num,
              regexp_extract(unit, '^([0-9]+(?:\.[0-9]+)?)?\s*(KG|G|L|ML)$', 2) AS sym
    FROM per
), sized AS (
    SELECT *, CASE sym WHEN 'KG' THEN 'KG' WHEN 'G' THEN 'KG' WHEN 'L' THEN 'L' WHEN 'ML' THEN 'L' END AS base_unit,
           CASE WHEN sym <> '' THEN coalesce(CASE WHEN num <> '' THEN CAST(num AS DOUBLE) END, 1.0)
                * CASE sym WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001 WHEN 'L' THEN 1.0 WHEN 'ML' THEN 0.001 END END
               AS base_quantity
    FROM parsed
)
SELECT commodity_name, unit, base_unit, base_quantity, n_rows, mean_price_php,
       mean_price_php / base_quantity AS mean_price_per_base_unit
FROM sized

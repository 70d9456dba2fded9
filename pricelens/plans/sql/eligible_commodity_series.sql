-- needs: analysis_rows
WITH s AS (
    SELECT commodity_name, price_date, avg(price_php) AS avg_price_php
    FROM analysis_rows WHERE commodity_name IS NOT NULL AND price_date IS NOT NULL
    GROUP BY commodity_name, price_date
), c AS (SELECT *, count(*) OVER (PARTITION BY commodity_name) AS months FROM s)
SELECT commodity_name, price_date, avg_price_php, months FROM c WHERE months >= 12

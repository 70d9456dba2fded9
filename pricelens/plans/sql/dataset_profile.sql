-- needs: analysis_rows
SELECT count(*) AS n_rows, min(price_date) AS first_date, max(price_date) AS last_date,
       count(DISTINCT region_name) AS regions, count(DISTINCT commodity_name) AS commodities,
       count(DISTINCT market_name) AS markets, min(price_php) AS min_price, max(price_php) AS max_price
FROM analysis_rows

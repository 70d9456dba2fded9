-- needs: analysis_rows
SELECT commodity_category,
       avg(price_php) FILTER (WHERE island_group = 'Luzon') AS "Luzon",
       avg(price_php) FILTER (WHERE island_group = 'Visayas') AS "Visayas",
       avg(price_php) FILTER (WHERE island_group = 'Mindanao') AS "Mindanao"
FROM analysis_rows WHERE commodity_category IS NOT NULL GROUP BY commodity_category

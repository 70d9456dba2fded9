-- needs: fact_prices
-- Fact values outside the accepted lists, with their row counts.
WITH long AS (
    SELECT 'island_group' AS column_name, island_group AS value FROM fact_prices
    UNION ALL SELECT 'price_type', price_type FROM fact_prices
    UNION ALL SELECT 'region_name', region_name FROM fact_prices
)
SELECT column_name, value, count(*) AS n_rows FROM long
WHERE value IS NOT NULL AND (
    (column_name = 'island_group' AND value NOT IN ('Luzon', 'Visayas', 'Mindanao'))
    OR (column_name = 'price_type' AND value NOT IN ('Retail', 'Wholesale'))
    OR (column_name = 'region_name' AND value NOT IN (
        'National Capital Region', 'Cordillera Administrative Region', 'Bangsamoro Autonomous Region',
        'Region I - Ilocos', 'Region II - Cagayan Valley', 'Region III - Central Luzon', 'Region IV-A - CALABARZON',
        'Region IV-B - MIMAROPA', 'Region V - Bicol', 'Region VI - Western Visayas', 'Region VII - Central Visayas',
        'Region VIII - Eastern Visayas', 'Region IX - Zamboanga Peninsula', 'Region X - Northern Mindanao',
        'Region XI - Davao', 'Region XII - SOCCSKSARGEN', 'Region XIII - Caraga')))
GROUP BY column_name, value

-- needs: silver_prices, silver_index
-- Conformed regions from prices and index (national row excluded), keyed by hash.
WITH names AS (
    SELECT region_name FROM silver_prices WHERE region_name IS NOT NULL
    UNION
    SELECT region_name FROM silver_index WHERE region_name IS NOT NULL AND region_name <> 'Philippines (National)'
)
SELECT md5(region_name) AS region_key, region_name,
       CASE
           WHEN region_name IN ('National Capital Region', 'Cordillera Administrative Region',
                                'Region I - Ilocos', 'Region II - Cagayan Valley', 'Region III - Central Luzon',
                                'Region IV-A - CALABARZON', 'Region IV-B - MIMAROPA', 'Region V - Bicol')
               THEN 'Luzon'
           WHEN region_name IN ('Region VI - Western Visayas', 'Region VII - Central Visayas',
                                'Region VIII - Eastern Visayas')
               THEN 'Visayas'
           ELSE 'Mindanao'
       END AS island_group
FROM names

-- needs: bronze_prices
-- Raw price-file region label -> standard name and island group.
WITH labels AS (
    SELECT DISTINCT adm1_name AS raw_label FROM bronze_prices
), keyed AS (
    SELECT raw_label,
           regexp_replace(raw_label, '^[ \t\x{00a0}]+|[ \t\x{00a0}]+$', '', 'g') AS trimmed
    FROM labels
), named AS (
    SELECT raw_label,
           CASE upper(trimmed)
               WHEN 'NATIONAL CAPITAL REGION' THEN 'National Capital Region'
               WHEN 'NATIONAL CAPITAL REGION (NCR)' THEN 'National Capital Region'
               WHEN 'CORDILLERA ADMINISTRATIVE REGION' THEN 'Cordillera Administrative Region'
               WHEN 'AUTONOMOUS REGION IN MUSLIM MINDANAO' THEN 'Bangsamoro Autonomous Region'
               WHEN 'REGION I' THEN 'Region I - Ilocos'
               WHEN 'REGION II' THEN 'Region II - Cagayan Valley'
               WHEN 'REGION III' THEN 'Region III - Central Luzon'
               WHEN 'REGION IV-A' THEN 'Region IV-A - CALABARZON'
               WHEN 'REGION IV-B' THEN 'Region IV-B - MIMAROPA'
               WHEN 'REGION V' THEN 'Region V - Bicol'
               WHEN 'REGION VI' THEN 'Region VI - Western Visayas'
               WHEN 'REGION VII' THEN 'Region VII - Central Visayas'
               WHEN 'REGION VIII' THEN 'Region VIII - Eastern Visayas'
               WHEN 'REGION IX' THEN 'Region IX - Zamboanga Peninsula'
               WHEN 'REGION X' THEN 'Region X - Northern Mindanao'
               WHEN 'REGION XI' THEN 'Region XI - Davao'
               WHEN 'REGION XII' THEN 'Region XII - SOCCSKSARGEN'
               WHEN 'REGION XIII' THEN 'Region XIII - Caraga'
               ELSE trimmed
           END AS region_name
    FROM keyed
)
SELECT raw_label, region_name,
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
FROM named

-- needs: bronze_index
-- Index-workbook region label -> standard name with the literal substring rules.
WITH labels AS (
    SELECT DISTINCT region AS raw_label FROM bronze_index WHERE region IS NOT NULL
), keyed AS (
    SELECT raw_label,
           regexp_replace(raw_label, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS trimmed,
           upper(regexp_replace(raw_label, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) AS k
    FROM labels
)
SELECT raw_label,
       CASE
           WHEN k = 'PHILIPPINES' THEN 'Philippines (National)'
           WHEN k LIKE '%NATIONAL CAPITAL%' THEN 'National Capital Region'
           WHEN k LIKE '%CORDILLERA%' THEN 'Cordillera Administrative Region'
           WHEN k LIKE '%MUSLIM MINDANAO%' OR k LIKE '%BANGSAMORO%' OR k LIKE '%BARMM%'
               THEN 'Bangsamoro Autonomous Region'
           WHEN k LIKE '%REGION I%' AND k NOT LIKE '%REGION II%' AND k NOT LIKE '%REGION III%'
               THEN 'Region I - Ilocos'
           WHEN k LIKE '%REGION II%' AND k NOT LIKE '%REGION III%' THEN 'Region II - Cagayan Valley'
           WHEN k LIKE '%REGION III%' THEN 'Region III - Central Luzon'
           WHEN k LIKE '%REGION IV-A%' OR k LIKE '%CALABARZON%' THEN 'Region IV-A - CALABARZON'
           WHEN k LIKE '%REGION IV-B%' OR k LIKE '%MIMAROPA%' THEN 'Region IV-B - MIMAROPA'
           WHEN k LIKE '%REGION V%' THEN 'Region V - Bicol'
           WHEN k LIKE '%REGION VI%' THEN 'Region VI - Western Visayas'
           WHEN k LIKE '%REGION VII%' THEN 'Region VII - Central Visayas'
           WHEN k LIKE '%REGION VIII%' THEN 'Region VIII - Eastern Visayas'
           WHEN k LIKE '%REGION IX%' THEN 'Region IX - Zamboanga Peninsula'
           WHEN k LIKE '%REGION X%' THEN 'Region X - Northern Mindanao'
           WHEN k LIKE '%REGION XI%' THEN 'Region XI - Davao'
           WHEN k LIKE '%REGION XII%' THEN 'Region XII - SOCCSKSARGEN'
           WHEN k LIKE '%REGION XIII%' OR k LIKE '%CARAGA%' THEN 'Region XIII - Caraga'
           ELSE trimmed
       END AS region_name
FROM keyed

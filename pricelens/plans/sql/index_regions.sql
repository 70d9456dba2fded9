-- needs: bronze_index
-- Index-workbook region label -> standard name, matching whole region numerals.
WITH labels AS (
    SELECT DISTINCT region AS raw_label FROM bronze_index WHERE region IS NOT NULL
), keyed AS (
    SELECT raw_label,
           regexp_replace(raw_label, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS trimmed,
           upper(regexp_replace(raw_label, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) AS k
    FROM labels
), numbered AS (
    SELECT *,
           list_filter(regexp_extract_all(k, 'REGION ([^ ()]*)', 1),
                       lambda w: w IN ('I', 'II', 'III', 'IV-A', 'IV-B', 'V', 'VI', 'VII', 'VIII', 'IX', 'X', 'XI', 'XII', 'XIII'))[1]
               AS numeral
    FROM keyed
)
SELECT raw_label,
       CASE
           WHEN k = 'PHILIPPINES' THEN 'Philippines (National)'
           WHEN contains(k, 'NATIONAL CAPITAL') THEN 'National Capital Region'
           WHEN contains(k, 'CORDILLERA') THEN 'Cordillera Administrative Region'
           WHEN contains(k, 'MUSLIM MINDANAO') OR contains(k, 'BANGSAMORO') OR contains(k, 'BARMM')
               THEN 'Bangsamoro Autonomous Region'
           WHEN numeral = 'I' THEN 'Region I - Ilocos'
           WHEN numeral = 'II' THEN 'Region II - Cagayan Valley'
           WHEN numeral = 'III' THEN 'Region III - Central Luzon'
           WHEN numeral = 'IV-A' THEN 'Region IV-A - CALABARZON'
           WHEN numeral = 'IV-B' THEN 'Region IV-B - MIMAROPA'
           WHEN numeral = 'V' THEN 'Region V - Bicol'
           WHEN numeral = 'VI' THEN 'Region VI - Western Visayas'
           WHEN numeral = 'VII' THEN 'Region VII - Central Visayas'
           WHEN numeral = 'VIII' THEN 'Region VIII - Eastern Visayas'
           WHEN numeral = 'IX' THEN 'Region IX - Zamboanga Peninsula'
           WHEN numeral = 'X' THEN 'Region X - Northern Mindanao'
           WHEN numeral = 'XI' THEN 'Region XI - Davao'
           WHEN numeral = 'XII' THEN 'Region XII - SOCCSKSARGEN'
           WHEN numeral = 'XIII' THEN 'Region XIII - Caraga'
           WHEN contains(k, 'CALABARZON') THEN 'Region IV-A - CALABARZON'
           WHEN contains(k, 'MIMAROPA') THEN 'Region IV-B - MIMAROPA'
           WHEN contains(k, 'CARAGA') THEN 'Region XIII - Caraga'
           ELSE trimmed
       END AS region_name
FROM numbered

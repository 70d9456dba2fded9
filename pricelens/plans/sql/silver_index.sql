-- needs: bronze_index, index_regions
-- Standardized long index (created_at left out).
SELECT r.region_name,
       regexp_replace(b.commodity, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS commodity_description,
       CASE WHEN contains(b.commodity, '-')
            THEN regexp_replace(split_part(b.commodity, '-', 1), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') END
           AS commodity_code,
       CAST(b.year AS INTEGER) AS cpi_year,
       regexp_replace(b.month, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS cpi_month,
       CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                          regexp_replace(b.month, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) AS INTEGER)
           AS cpi_month_num,
       CAST(b.cpi_value AS DOUBLE) AS cpi_value,
       regexp_replace(b.source_file, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS source_file
FROM bronze_index b
JOIN index_regions r ON b.region = r.raw_label
WHERE b.region IS NOT NULL AND b.commodity IS NOT NULL AND b.cpi_value IS NOT NULL
  AND regexp_replace(b.month, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') IS NOT NULL
  AND regexp_replace(b.month, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') <> 'Ave'

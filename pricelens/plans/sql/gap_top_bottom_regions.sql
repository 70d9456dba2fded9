-- needs: inflation_gap_by_region
SELECT * FROM (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY mean_gap DESC, region_name) AS INTEGER) AS rank,
           region_name, mean_gap FROM inflation_gap_by_region
) WHERE rank <= 3
UNION ALL
SELECT * FROM (
    SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY mean_gap ASC, region_name) AS INTEGER) AS rank,
           region_name, mean_gap FROM inflation_gap_by_region
) WHERE rank <= 3

-- needs: price_change_between_years, analysis_rows, region_extremes, inflation_gap_by_region, commodity_volatility
WITH fx AS (
    SELECT avg(current_usd_php_rate) FILTER (WHERE price_year = 2018) AS a,
           avg(current_usd_php_rate) FILTER (WHERE price_year = 2023) AS b
    FROM analysis_rows
), gap AS (
    SELECT region_name, mean_gap FROM inflation_gap_by_region WHERE mean_gap IS NOT NULL
    ORDER BY mean_gap DESC, region_name LIMIT 1
)
SELECT 'price_change_pct' AS metric, CAST(NULL AS VARCHAR) AS label, pct_change AS value FROM price_change_between_years
UNION ALL
SELECT 'fx_change_pct', NULL, CASE WHEN a <> 0 THEN (b / a - 1) * 100 END FROM fx
UNION ALL
SELECT 'dearest_region', highest_region, highest_mean FROM region_extremes
UNION ALL
SELECT 'cheapest_region', lowest_region, lowest_mean FROM region_extremes
UNION ALL
SELECT 'largest_gap_region', region_name, mean_gap FROM gap
UNION ALL
SELECT 'most_volatile_commodity', commodity_name, price_std FROM commodity_volatility WHERE volatility_rank = 1

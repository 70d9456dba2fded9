-- needs: region_mean_price
WITH hi AS (SELECT region_name, mean_price_php FROM region_mean_price ORDER BY mean_price_php DESC, region_name LIMIT 1),
     lo AS (SELECT region_name, mean_price_php FROM region_mean_price ORDER BY mean_price_php ASC, region_name LIMIT 1)
SELECT hi.region_name AS highest_region, hi.mean_price_php AS highest_mean,
       lo.region_name AS lowest_region, lo.mean_price_php AS lowest_mean,
       hi.mean_price_php - lo.mean_price_php AS spread
FROM hi, lo

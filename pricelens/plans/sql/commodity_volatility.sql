-- needs: analysis_rows
WITH per AS (
    SELECT commodity_name, CASE WHEN count(price_php) >= 2 THEN stddev_samp(price_php) END AS price_std,
           count(*) AS n_rows
    FROM analysis_rows WHERE commodity_name IS NOT NULL GROUP BY commodity_name
)
SELECT commodity_name, price_std, n_rows,
       CAST(row_number() OVER (ORDER BY price_std DESC NULLS LAST, commodity_name ASC) AS INTEGER) AS volatility_rank
FROM per

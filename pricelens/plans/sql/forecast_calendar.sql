-- needs: rice_monthly_series
-- Series dates plus the twelve month starts after the last date, with the rate regressor for each.
WITH last AS (
    SELECT max(ds) AS last_ds, arg_max(bsp_rate, ds) FILTER (WHERE bsp_rate IS NOT NULL) AS last_rate
    FROM rice_monthly_series
)
SELECT ds, false AS is_future, bsp_rate FROM rice_monthly_series
UNION ALL
SELECT (date_trunc('month', last_ds) + to_months(CAST(k AS INTEGER)))::DATE AS ds, true AS is_future, last_rate AS bsp_rate
FROM last, (SELECT unnest(range(1, 13)) AS k) steps
WHERE last_ds IS NOT NULL

-- needs: rice_monthly_series
SELECT ds, y, bsp_rate FROM rice_monthly_series ORDER BY ds DESC LIMIT 6

-- needs: silver_rates
SELECT rate_month_date, usd_php_rate, data_source FROM silver_rates WHERE usd_php_rate <= 0

-- needs: silver_index
-- Mean food index per region and month.
SELECT region_name, cpi_year, cpi_month_num, round(avg(cpi_value), 10) AS avg_food_cpi, count(*) AS series
FROM silver_index
WHERE contains(upper(commodity_description), 'FOOD') AND cpi_month_num IS NOT NULL
GROUP BY region_name, cpi_year, cpi_month_num

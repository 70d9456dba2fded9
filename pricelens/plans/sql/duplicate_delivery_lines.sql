-- needs: bronze_prices
-- Landed lines delivered more than once, per delivery month.
WITH lines AS (
    SELECT source_file, line_no, count(*) AS copies FROM bronze_prices GROUP BY source_file, line_no
)
SELECT CAST(regexp_extract(source_file, '_([0-9]{6})_', 1) AS INTEGER) AS delivery_month, count(*) AS lines,
       count(*) FILTER (WHERE copies > 1) AS duplicated_lines, sum(copies - 1) AS extra_rows
FROM lines GROUP BY 1

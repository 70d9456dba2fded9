-- needs: inflation_gap_rows
SELECT region_name,
       avg(inflation_gap) FILTER (WHERE price_year = 2018) AS "2018",
       avg(inflation_gap) FILTER (WHERE price_year = 2019) AS "2019",
       avg(inflation_gap) FILTER (WHERE price_year = 2020) AS "2020",
       avg(inflation_gap) FILTER (WHERE price_year = 2021) AS "2021",
       avg(inflation_gap) FILTER (WHERE price_year = 2022) AS "2022",
       avg(inflation_gap) FILTER (WHERE price_year = 2023) AS "2023",
       avg(inflation_gap) FILTER (WHERE price_year = 2024) AS "2024",
       avg(inflation_gap) FILTER (WHERE price_year = 2025) AS "2025"
FROM inflation_gap_rows WHERE region_name IS NOT NULL GROUP BY region_name

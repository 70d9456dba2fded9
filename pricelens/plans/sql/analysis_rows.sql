-- needs: fact_prices
-- Fact rows from 2018 on, the input of the exploratory reports.
SELECT * FROM fact_prices WHERE price_year >= 2018

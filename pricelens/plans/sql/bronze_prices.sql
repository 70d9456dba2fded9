-- Landed price lines without tag lines; NULL dates stay.
SELECT * FROM price_rows WHERE obs_date IS NULL OR obs_date NOT LIKE '#%'

-- One record per numeric cell of the index workbooks' active sheets.
WITH cells AS (
    SELECT source_file, row_idx, col_idx,
           regexp_replace(cell_text, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS text, cell_text
    FROM sheet_cells
    WHERE is_active AND source_file LIKE 'cpi\_%.xlsx' ESCAPE '\'
), by_col AS (
    SELECT source_file, col_idx,
           max(CASE WHEN row_idx = 2 AND regexp_full_match(text, '[0-9]+') THEN CAST(text AS INTEGER) END) AS year_here,
           max(CASE WHEN row_idx = 3 THEN text END) AS month
    FROM cells WHERE row_idx IN (2, 3)
    GROUP BY source_file, col_idx
), headers AS (
    SELECT source_file, col_idx, year, month FROM (
        SELECT *, last_value(year_here IGNORE NULLS) OVER (
            PARTITION BY source_file ORDER BY col_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year
        FROM by_col)
    WHERE year IS NOT NULL AND month IS NOT NULL AND month NOT IN ('', 'None', 'Ave')
), labels AS (
    SELECT source_file, row_idx, text AS region FROM cells
    WHERE row_idx >= 4 AND col_idx = 0 AND text IS NOT NULL AND text <> ''
), series AS (
    SELECT source_file, row_idx, text AS commodity FROM cells WHERE row_idx >= 4 AND col_idx = 1
), both_rows AS (
    SELECT coalesce(s.source_file, l.source_file) AS source_file, coalesce(s.row_idx, l.row_idx) AS row_idx,
           s.commodity, l.region
    FROM series s FULL OUTER JOIN labels l ON s.source_file = l.source_file AND s.row_idx = l.row_idx
), filled AS (
    SELECT source_file, row_idx, commodity,
           last_value(region IGNORE NULLS) OVER (
               PARTITION BY source_file ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS region
    FROM both_rows
), kept_rows AS (
    SELECT * FROM filled
    WHERE commodity IS NOT NULL AND commodity NOT IN ('', 'None', 'Jan')
      AND NOT contains(commodity, 'Consumer Price Index')
), vals AS (
    SELECT source_file, row_idx, col_idx,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(text AS DOUBLE) END AS cpi_value
    FROM cells WHERE row_idx >= 4
)
SELECT r.region, r.commodity, CAST(h.year AS INTEGER) AS year, h.month, v.cpi_value, v.source_file
FROM vals v
JOIN headers h ON v.source_file = h.source_file AND v.col_idx = h.col_idx
JOIN kept_rows r ON v.source_file = r.source_file AND v.row_idx = r.row_idx
WHERE v.cpi_value IS NOT NULL

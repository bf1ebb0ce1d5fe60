WITH sheet_rows AS (
    SELECT 2021 AS Year, row_no, list_value(*COLUMNS('^c[0-9]+$')) AS cells FROM sheet_2021
    UNION ALL SELECT 2022, row_no, list_value(*COLUMNS('^c[0-9]+$')) FROM sheet_2022
    UNION ALL SELECT 2023, row_no, list_value(*COLUMNS('^c[0-9]+$')) FROM sheet_2023
), ranked AS (
    SELECT *, cells[1] AS raw_item, replace(cells[1], ' ', '') AS ItemCode,
           row_no = min(row_no) OVER (PARTITION BY Year) AS is_top_row,
           min(row_no) OVER (PARTITION BY Year, replace(cells[1], ' ', '')) AS kept_row_no
    FROM sheet_rows
)
SELECT *, replace(raw_cell, ' ', '') AS cell
FROM (SELECT * EXCLUDE (cells), CAST(unnest(range(len(cells))) AS INTEGER) AS col_no,
             unnest(cells) AS raw_cell
      FROM ranked)

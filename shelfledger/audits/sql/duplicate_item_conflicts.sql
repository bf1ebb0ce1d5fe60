-- uses: stock_cells
SELECT later.Year, later.row_no, later.ItemCode, later.kept_row_no,
       CAST(count(*) FILTER (later.cell IS DISTINCT FROM kept.cell) AS INTEGER) AS differing_cells,
       CAST(count(later.cell) FILTER (kept.cell IS NULL) AS INTEGER) AS lost_cells
FROM stock_cells later
JOIN stock_cells kept
  ON kept.Year = later.Year AND kept.row_no = later.kept_row_no AND kept.col_no = later.col_no
WHERE later.ItemCode IS NOT NULL AND later.row_no <> later.kept_row_no
GROUP BY ALL

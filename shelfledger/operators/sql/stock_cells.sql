-- uses: sheet_cells, sheet_columns
SELECT *, as_number(cell) AS OnHand
FROM sheet_cells JOIN sheet_columns USING (Year, col_no)
WHERE role = 'stock'

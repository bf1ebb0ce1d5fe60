-- uses: stock_cells
SELECT Year, row_no, col_no, raw_item AS ItemCode, WhsCode, raw_cell AS onhand_text,
       raw_date_text AS date_text
FROM stock_cells
WHERE raw_cell IS NOT NULL

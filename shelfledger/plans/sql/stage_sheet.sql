-- uses: sheet_cells, sheet_columns
SELECT row_no, ItemCode,
       coalesce(list(cell ORDER BY col_no) FILTER (
           role NOT IN ('item', 'dropped')
           AND header_text NOT IN ('OnHand', 'IsCommited', 'OnOrder', 'AvgPrice')), []) AS cells,
       max(figure) FILTER (header_text = 'OnHand') AS OnHand,
       max(figure) FILTER (header_text = 'IsCommited') AS IsCommited,
       max(figure) FILTER (header_text = 'OnOrder') AS OnOrder,
       max(figure) FILTER (header_text = 'AvgPrice') AS AvgPrice
FROM (SELECT *, as_number(cell) AS figure FROM sheet_cells) JOIN sheet_columns USING (Year, col_no)
WHERE Year = 2022 AND row_no = kept_row_no
GROUP BY row_no, ItemCode

-- uses: stock_cells
SELECT Year, ItemCode, WhsCode, RecordDate, max(OnHand) AS figure,
       lag(max(OnHand)) OVER (PARTITION BY Year, ItemCode, WhsCode
                              ORDER BY RecordDate NULLS FIRST, date_text) AS previous
FROM stock_cells
WHERE row_no = kept_row_no AND ItemCode IS NOT NULL AND date_text IS NOT NULL AND OnHand <> 0
GROUP BY Year, ItemCode, WhsCode, RecordDate, date_text

-- uses: sheet_figures
SELECT Year, ItemCode, WhsCode,
       max(CASE WHEN abs(figure - previous) > least(500, 5 * abs(previous))
                THEN previous ELSE figure END) AS OnHand,
       0e0 AS IsCommited, 0e0 AS OnOrder, 0e0 AS AvgPrice, 'Y' AS ValidFor, RecordDate
FROM sheet_figures
GROUP BY Year, ItemCode, WhsCode, RecordDate

-- uses: daily_points
SELECT ItemCode, WhsCode, arg_max(OnHand, RecordDate) AS stock, max(RecordDate) AS stock_date
FROM daily_points
WHERE RecordDate <= DATE '2025-01-31'
GROUP BY ALL

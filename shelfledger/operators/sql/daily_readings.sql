-- uses: parsed_logs
SELECT ItemCode, WhsCode, RecordDate, max(OnHand) AS OnHand
FROM parsed_logs
WHERE ItemCode IS NOT NULL AND WhsCode IS NOT NULL AND RecordDate IS NOT NULL AND OnHand <> 0
GROUP BY ALL

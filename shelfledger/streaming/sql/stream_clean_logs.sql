-- uses: parsed_logs
SELECT DISTINCT log_id, ItemCode, WhsCode, RecordDate, OnHand
FROM parsed_logs
WHERE ItemCode IS NOT NULL AND WhsCode IS NOT NULL AND RecordDate IS NOT NULL AND OnHand <> 0

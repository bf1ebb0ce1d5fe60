-- uses: parsed_logs
SELECT ItemCode, WhsCode, RecordDate,
       CASE WHEN bool_or(onhand_text = 'DC') THEN 'N' ELSE 'Y' END AS ValidFor,
       max(OnHand) AS OnHand
FROM parsed_logs
WHERE ItemCode IS NOT NULL AND WhsCode IS NOT NULL AND onhand_text IS NOT NULL
  AND RecordDate IS NOT NULL
GROUP BY ItemCode, WhsCode, RecordDate

-- uses: parsed_logs
WITH figures AS (
    SELECT ItemCode, WhsCode, RecordDate, max(OnHand) AS figure,
           lag(max(OnHand)) OVER (PARTITION BY ItemCode, WhsCode
                                  ORDER BY RecordDate NULLS FIRST, date_text) AS previous
    FROM parsed_logs
    WHERE ItemCode IS NOT NULL AND WhsCode IS NOT NULL AND date_text IS NOT NULL AND OnHand <> 0
    GROUP BY ItemCode, WhsCode, RecordDate, date_text
)
SELECT ItemCode, WhsCode,
       max(CASE WHEN abs(figure - previous) > least(500, 5 * abs(previous))
                THEN previous ELSE figure END) AS OnHand,
       0e0 AS IsCommited, 0e0 AS OnOrder, 0e0 AS AvgPrice, 'Y' AS ValidFor, RecordDate
FROM figures
GROUP BY ItemCode, WhsCode, RecordDate

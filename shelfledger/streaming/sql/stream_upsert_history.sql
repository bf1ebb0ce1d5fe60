-- uses: daily_readings
SELECT ItemCode, WhsCode, OnHand, 0e0 AS IsCommited, 0e0 AS OnOrder, 0e0 AS AvgPrice,
       'Y' AS ValidFor, RecordDate
FROM daily_readings

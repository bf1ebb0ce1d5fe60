SELECT itemcode AS ItemCode, whscode AS WhsCode, recorddate AS RecordDate, max(onhand) AS OnHand
FROM stock_history
WHERE recorddate IS NOT NULL AND isfinite(onhand)
GROUP BY ALL

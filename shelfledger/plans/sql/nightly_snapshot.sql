WITH nights AS (SELECT DATE '2025-02-01' + CAST(n AS INTEGER) AS night FROM range(28) t(n))
SELECT itemcode AS ItemCode, whscode AS WhsCode, onhand AS OnHand,
       coalesce(iscommited, 0) AS IsCommited, coalesce(onorder, 0) AS OnOrder,
       coalesce(avgprice, 0) AS AvgPrice, coalesce(validfor, 'Y') AS ValidFor, night AS RecordDate
FROM nights JOIN balance_changes ON changed_at <= night + INTERVAL 23 HOUR
QUALIFY row_number() OVER (PARTITION BY itemcode, whscode, night
                           ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT removed

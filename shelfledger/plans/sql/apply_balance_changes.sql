-- uses: daily_points
SELECT itemcode AS ItemCode, whscode AS WhsCode, onhand AS OnHand,
       CAST(changed_at AS DATE) AS RecordDate, change_id
FROM balance_changes
QUALIFY row_number() OVER (PARTITION BY itemcode, whscode
                           ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT removed
UNION ALL
SELECT ItemCode, WhsCode, arg_max(OnHand, RecordDate), max(RecordDate), NULL
FROM daily_points ANTI JOIN balance_changes USING (ItemCode, WhsCode)
GROUP BY ItemCode, WhsCode

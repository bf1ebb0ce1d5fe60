SELECT itemcode AS ItemCode, whscode AS WhsCode, change_id, changed_at, onhand AS OnHand,
       onhand - coalesce(iscommited, 0) AS available
FROM balance_changes
QUALIFY row_number() OVER (PARTITION BY itemcode, whscode
                           ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT removed

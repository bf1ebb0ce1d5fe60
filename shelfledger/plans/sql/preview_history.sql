-- uses: history_rows
SELECT * FROM history_rows
ORDER BY RecordDate DESC NULLS LAST, ItemCode, WhsCode, OnHand NULLS FIRST, IsCommited NULLS FIRST,
         OnOrder NULLS FIRST, AvgPrice NULLS FIRST, ValidFor NULLS FIRST
LIMIT 10

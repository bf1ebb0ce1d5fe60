-- uses: history_rows
SELECT * FROM history_rows
QUALIFY row_number() OVER (
    PARTITION BY ItemCode, WhsCode, RecordDate
    ORDER BY OnHand NULLS FIRST, IsCommited NULLS FIRST, OnOrder NULLS FIRST,
             AvgPrice NULLS FIRST, ValidFor NULLS FIRST) = 1

-- uses: history_rows
SELECT * FROM history_rows
QUALIFY row_number() OVER (
    PARTITION BY ItemCode, WhsCode
    ORDER BY RecordDate DESC NULLS LAST, OnHand DESC NULLS LAST, IsCommited DESC NULLS LAST,
             OnOrder DESC NULLS LAST, AvgPrice DESC NULLS LAST, ValidFor DESC NULLS LAST) = 1

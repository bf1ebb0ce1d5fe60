-- uses: stock_cells
WITH counted AS (
    SELECT * FROM stock_cells
    WHERE row_no = kept_row_no AND ItemCode IS NOT NULL AND date_text IS NOT NULL AND OnHand <> 0
    QUALIFY row_number() OVER (PARTITION BY Year, ItemCode, WhsCode, date_text
                               ORDER BY OnHand DESC, col_no DESC) = 1
)
SELECT Year, row_no, col_no, ItemCode, WhsCode, RecordDate, OnHand AS typed_value,
       lag(OnHand) OVER (PARTITION BY Year, ItemCode, WhsCode
                         ORDER BY RecordDate NULLS FIRST, date_text) AS replacement
FROM counted
QUALIFY abs(typed_value - replacement) > least(500, 5 * abs(replacement))

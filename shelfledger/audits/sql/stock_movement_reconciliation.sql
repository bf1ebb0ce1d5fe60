-- uses: point_steps
WITH moves AS (
    SELECT ItemCode, WhsCode, RecordDate, prev_date, OnHand - prev_value AS stock_change,
           (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM purchase_lines l
            WHERE l.itemcode = s.ItemCode AND l.whscode = s.WhsCode
              AND received_on > s.prev_date AND received_on <= s.RecordDate) AS received,
           (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM invoice_lines l
            WHERE l.itemcode = s.ItemCode AND l.whscode = s.WhsCode
              AND sold_on > s.prev_date AND sold_on <= s.RecordDate) AS sold
    FROM point_steps s
)
SELECT *, stock_change - received + sold AS unexplained FROM moves WHERE abs(unexplained) > 1e-6

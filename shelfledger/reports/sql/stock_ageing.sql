-- uses: stock_on_report_date
WITH receipts AS (
    SELECT itemcode, whscode, quantity, DATE '2025-01-31' - received_on AS age,
           sum(quantity) OVER (PARTITION BY itemcode, whscode
                               ORDER BY received_on DESC, po_line_id) - quantity AS newer
    FROM purchase_lines
    WHERE quantity > 0 AND received_on <= DATE '2025-01-31'
), assigned AS (
    SELECT s.*, age, least(coalesce(quantity, 0), greatest(stock - newer, 0)) AS units
    FROM stock_on_report_date s LEFT JOIN receipts USING (ItemCode, WhsCode)
    WHERE stock > 0
)
SELECT ItemCode, WhsCode, stock,
       coalesce(sum(units) FILTER (age <= 90), 0) AS units_0_90,
       coalesce(sum(units) FILTER (age BETWEEN 91 AND 180), 0) AS units_91_180,
       coalesce(sum(units) FILTER (age > 180), 0) AS units_over_180,
       stock - sum(units) AS units_unmatched
FROM assigned
GROUP BY ItemCode, WhsCode, stock

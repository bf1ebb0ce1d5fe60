-- uses: daily_points
SELECT line_id, p.RecordDate AS stock_date, p.OnHand AS stock_before,
       CASE WHEN p.OnHand IS NOT NULL THEN quantity > 0 AND quantity > p.OnHand END AS oversold
FROM invoice_lines l
ASOF LEFT JOIN daily_points p
     ON p.ItemCode = l.itemcode AND p.WhsCode = l.whscode AND l.sold_on > p.RecordDate

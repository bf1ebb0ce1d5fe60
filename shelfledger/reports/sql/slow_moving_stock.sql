-- uses: stock_on_report_date
SELECT s.*, max(sold_on) AS last_sold,
       CAST(DATE '2025-01-31' - max(sold_on) AS INTEGER) AS idle_days
FROM stock_on_report_date s
LEFT JOIN invoice_lines l ON l.itemcode = s.ItemCode AND l.whscode = s.WhsCode AND quantity > 0
                         AND sold_on <= DATE '2025-01-31'
WHERE stock > 0
GROUP BY s.ItemCode, s.WhsCode, stock, stock_date
HAVING idle_days IS NULL OR idle_days >= 120

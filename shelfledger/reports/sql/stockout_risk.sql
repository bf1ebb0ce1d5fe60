-- uses: stock_on_report_date
SELECT *, 90 * greatest(stock, 0) / units_sold AS days_cover,
       90 * stock < 120 * units_sold AS at_risk
FROM (SELECT s.ItemCode, s.WhsCode, stock, CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM stock_on_report_date s JOIN invoice_lines USING (ItemCode, WhsCode)
      WHERE DATE '2025-01-31' - sold_on BETWEEN 0 AND 89
      GROUP BY ALL)
WHERE units_sold > 0

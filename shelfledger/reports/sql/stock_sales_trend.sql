-- uses: daily_points
WITH stock AS (
    SELECT ItemCode, month_start, sum(closing) AS closing_stock
    FROM (SELECT ItemCode, WhsCode, CAST(date_trunc('month', RecordDate) AS DATE) AS month_start,
                 arg_max(OnHand, RecordDate) AS closing
          FROM daily_points GROUP BY ALL)
    GROUP BY ALL
), sales AS (
    SELECT itemcode AS ItemCode, CAST(date_trunc('month', sold_on) AS DATE) AS month_start,
           sum(quantity) AS units, sum(quantity * CAST(unit_price AS DECIMAL(26, 2))) AS money
    FROM invoice_lines
    WHERE itemcode IS NOT NULL
    GROUP BY ALL
)
SELECT m.ItemCode, m.month_start, m.closing_stock, m.closing_stock - b.closing_stock AS stock_change,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(money, 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT * FROM stock FULL JOIN sales USING (ItemCode, month_start)) m
LEFT JOIN stock b ON b.ItemCode = m.ItemCode AND b.month_start + INTERVAL 1 MONTH = m.month_start

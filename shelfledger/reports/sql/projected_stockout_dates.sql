-- uses: stockout_risk, open_orders
WITH days AS (
    SELECT *, CAST(unnest(range(1, 121)) AS INTEGER) AS k FROM stockout_risk
), balances AS (
    SELECT d.ItemCode, d.WhsCode, stock, units_sold, k,
           90 * (stock + coalesce(sum(quantity), 0)) < k * units_sold AS short
    FROM days d
    LEFT JOIN open_orders o ON o.itemcode = d.ItemCode AND o.whscode = d.WhsCode
                           AND coalesce(due_on, ordered_on + 120) <= DATE '2025-01-31' + k
    GROUP BY d.ItemCode, d.WhsCode, stock, units_sold, k
)
SELECT ItemCode, WhsCode, stock, units_sold,
       DATE '2025-01-31' + min(k) FILTER (short) AS stockout_date,
       CAST(count(*) FILTER (short) AS INTEGER) AS short_days
FROM balances
GROUP BY ItemCode, WhsCode, stock, units_sold

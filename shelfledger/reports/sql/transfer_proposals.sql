-- uses: stock_on_report_date, stockout_risk, open_orders
WITH positions AS (
    SELECT s.ItemCode, s.WhsCode,
           CAST(floor(least(greatest(s.stock, 0),
                            s.stock + coalesce(sum(quantity), 0) - 4 * coalesce(units_sold, 0) / 3))
                AS BIGINT) AS spare
    FROM stock_on_report_date s
    LEFT JOIN stockout_risk USING (ItemCode, WhsCode)
    LEFT JOIN open_orders USING (ItemCode, WhsCode)
    GROUP BY s.ItemCode, s.WhsCode, s.stock, units_sold
), stretches AS (
    SELECT *, sum(abs(spare)) OVER (PARTITION BY ItemCode, sign(spare)
                                    ORDER BY abs(spare) DESC, WhsCode) AS high,
           high - abs(spare) AS low
    FROM positions
)
SELECT g.ItemCode, g.WhsCode AS from_warehouse, t.WhsCode AS to_warehouse,
       CAST(least(g.high, t.high) - greatest(g.low, t.low) AS BIGINT) AS units
FROM stretches g JOIN stretches t ON g.ItemCode = t.ItemCode
WHERE g.spare > 0 AND t.spare < 0 AND g.low < t.high AND t.low < g.high

-- uses: stockout_risk, open_orders
WITH needs AS (
    SELECT r.ItemCode, r.WhsCode, stock, units_sold,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units,
           4 * units_sold / 3 - stock - coalesce(sum(quantity), 0) AS need
    FROM stockout_risk r LEFT JOIN open_orders USING (ItemCode, WhsCode)
    GROUP BY r.ItemCode, r.WhsCode, stock, units_sold
), packed AS (
    SELECT n.*, supplier_code, CASE WHEN pack_size > 0 THEN pack_size ELSE 1 END AS pack
    FROM needs n LEFT JOIN item_master USING (ItemCode)
)
SELECT ItemCode, WhsCode, supplier_code, stock, units_sold, open_units,
       CAST(ceil(need / pack) * pack AS BIGINT) AS order_units
FROM packed
WHERE need > 0

-- uses: stockout_episodes
SELECT e.ItemCode, e.WhsCode, first_date, days_out,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS prior_units,
       coalesce(sum(quantity), 0) * days_out / 28 AS lost_units,
       coalesce(sum(quantity * CAST(unit_price AS DOUBLE)), 0) * days_out / 28 AS lost_revenue
FROM stockout_episodes e
LEFT JOIN invoice_lines l ON l.itemcode = e.ItemCode AND l.whscode = e.WhsCode AND quantity > 0
                         AND sold_on BETWEEN first_date - 28 AND first_date - 1
GROUP BY e.ItemCode, e.WhsCode, first_date, days_out

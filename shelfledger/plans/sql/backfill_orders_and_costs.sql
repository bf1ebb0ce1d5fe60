-- uses: curate_daily_logs
SELECT h.ItemCode, h.WhsCode, OnHand, IsCommited,
       CAST(coalesce(sum(quantity) FILTER (received_on IS NULL OR received_on > RecordDate), 0)
            AS DOUBLE) AS OnOrder,
       coalesce(sum(CAST(quantity AS DOUBLE) * unit_cost)
                    FILTER (received_on <= RecordDate AND quantity > 0)
                / sum(quantity)
                    FILTER (received_on <= RecordDate AND quantity > 0 AND unit_cost IS NOT NULL),
                0) AS AvgPrice,
       ValidFor, RecordDate
FROM curate_daily_logs h
LEFT JOIN purchase_lines p
       ON p.itemcode = h.ItemCode AND p.whscode = h.WhsCode AND ordered_on <= RecordDate
GROUP BY h.ItemCode, h.WhsCode, OnHand, IsCommited, ValidFor, RecordDate

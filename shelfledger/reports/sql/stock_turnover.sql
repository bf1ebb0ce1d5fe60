-- uses: daily_points
WITH held AS (
    SELECT ItemCode, WhsCode, CAST(year(RecordDate) AS INTEGER) AS Year, count(*) AS points,
           avg(greatest(OnHand, 0)) AS mean_stock
    FROM daily_points
    GROUP BY ALL
), sold AS (
    SELECT *, (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM invoice_lines l
               WHERE l.itemcode = h.ItemCode AND l.whscode = h.WhsCode
                 AND year(sold_on) = h.Year) AS units_sold
    FROM held h
)
SELECT *, units_sold / nullif(mean_stock, 0) AS turns FROM sold

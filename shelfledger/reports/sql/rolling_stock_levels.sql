-- uses: daily_points
SELECT p.*, CAST(count(*) AS INTEGER) AS points, avg(q.OnHand) AS mean_stock,
       min(q.OnHand) AS min_stock, max(q.OnHand) AS max_stock
FROM daily_points p
JOIN daily_points q ON q.ItemCode = p.ItemCode AND q.WhsCode = p.WhsCode
                   AND q.RecordDate BETWEEN p.RecordDate - 27 AND p.RecordDate
GROUP BY ALL

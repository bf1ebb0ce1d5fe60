-- uses: warehouse_days, point_steps
SELECT d.WhsCode, d.RecordDate, count(OnHand) AS item_count,
       count(*) FILTER (p.RecordDate < d.RecordDate) AS carried,
       coalesce(sum(OnHand), 0) AS total_stock
FROM warehouse_days d
LEFT JOIN point_steps p ON p.WhsCode = d.WhsCode
                       AND p.RecordDate BETWEEN d.RecordDate - 7 AND d.RecordDate
                       AND coalesce(p.next_date, DATE 'infinity') > d.RecordDate
GROUP BY d.WhsCode, d.RecordDate

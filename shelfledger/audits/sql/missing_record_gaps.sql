-- uses: point_steps
SELECT ItemCode, WhsCode, prev_date AS last_seen, RecordDate AS next_seen,
       CAST(count(*) AS INTEGER) AS missing_weekdays
FROM (SELECT *, unnest(range(prev_date + 1, RecordDate, INTERVAL 1 DAY)) AS skipped FROM point_steps)
WHERE isodow(skipped) <= 5
GROUP BY ALL

-- uses: daily_readings, daily_points
SELECT WhsCode, CAST(date_trunc('month', RecordDate) AS DATE) AS month_start,
       count(*) FILTER (r.OnHand = p.OnHand) AS agreeing,
       count(*) FILTER (r.OnHand <> p.OnHand) AS differing,
       count(*) FILTER (p.OnHand IS NULL) AS log_only,
       count(*) FILTER (r.OnHand IS NULL) AS history_only,
       coalesce(sum(abs(r.OnHand - p.OnHand)), 0) AS unit_gap
FROM daily_readings r
FULL JOIN (SELECT * FROM daily_points WHERE OnHand <> 0) p USING (ItemCode, WhsCode, RecordDate)
GROUP BY ALL

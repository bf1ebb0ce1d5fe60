-- uses: parsed_logs
SELECT WhsCode, CAST(date_trunc('month', logged_at) AS DATE) AS month_start, count(*) AS entries,
       count(*) FILTER (delay < 0) AS postdated, count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week, count(*) FILTER (delay > 7) AS later,
       CAST(max(delay) AS INTEGER) AS longest_days
FROM (SELECT DISTINCT log_id, WhsCode, logged_at, CAST(logged_at AS DATE) - RecordDate AS delay
      FROM parsed_logs
      WHERE WhsCode IS NOT NULL AND RecordDate IS NOT NULL)
GROUP BY ALL

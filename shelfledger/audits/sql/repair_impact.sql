-- uses: reading_steps
SELECT WhsCode, CAST(date_trunc('month', RecordDate) AS DATE) AS month_start, count(*) AS readings,
       count(*) FILTER (jumps) AS replaced, count(*) FILTER (jumps AND jumped_before) AS echoes,
       coalesce(sum(abs_change) FILTER (jumps), 0) AS units_changed
FROM (SELECT *, lag(jumps) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS jumped_before
      FROM reading_steps)
GROUP BY ALL

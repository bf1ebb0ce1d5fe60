WITH changes AS (
    SELECT DISTINCT change_id, whscode, removed, arrived_at,
           CAST(changed_at AS DATE)
               + CAST(CAST(changed_at AS TIME) > TIME '23:00:00' AS INTEGER) AS RecordDate
    FROM balance_changes
)
SELECT whscode AS WhsCode, RecordDate, count(*) AS change_count,
       count(*) FILTER (removed) AS removals,
       count(*) FILTER (arrived_at > RecordDate + INTERVAL 23 HOUR) AS late_count
FROM changes
GROUP BY whscode, RecordDate

WITH by_day AS (
    SELECT *, DATE '2025-02-01' + CAST(unnest(range(28)) AS INTEGER) AS RecordDate,
           CASE WHEN NOT removed AND isfinite(onhand) THEN onhand ELSE 0 END AS stock
    FROM balance_changes
), moments AS (
    SELECT itemcode, whscode, RecordDate,
           coalesce(last(stock ORDER BY changed_at, change_id)
                    FILTER (changed_at <= RecordDate + INTERVAL 12 HOUR), 0) AS at_noon,
           coalesce(last(stock ORDER BY changed_at, change_id)
                    FILTER (changed_at <= RecordDate + INTERVAL 23 HOUR), 0) AS at_night
    FROM by_day
    GROUP BY itemcode, whscode, RecordDate
)
SELECT whscode AS WhsCode, RecordDate, count(*) FILTER (at_noon <> at_night) AS items_moved,
       sum(abs(at_night - at_noon)) AS unit_gap
FROM moments
GROUP BY ALL

-- uses: daily_readings
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ItemCode, WhsCode, RecordDate, OnHand AS raw_value,
           row_number() OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS n
    FROM daily_readings
), walk AS (
    SELECT *, 0 AS streak, raw_value AS repaired FROM numbered WHERE n = 1
    UNION ALL
    SELECT * EXCLUDE (held, streak, repaired),
           CASE WHEN held THEN streak + 1 ELSE 0 END, CASE WHEN held THEN repaired ELSE raw_value END
    FROM (SELECT r.*, w.streak, w.repaired,
                 w.streak < 3
                 AND abs(r.raw_value - w.repaired) > least(500, 5 * abs(w.repaired)) AS held
          FROM walk w
          JOIN numbered r ON r.ItemCode = w.ItemCode AND r.WhsCode = w.WhsCode AND r.n = w.n + 1)
)
SELECT ItemCode, WhsCode, RecordDate, raw_value, streak > 0 AS replaced, repaired AS OnHand
FROM walk

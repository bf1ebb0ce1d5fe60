-- uses: point_steps
SELECT ItemCode, WhsCode, min(RecordDate) AS first_date, max(RecordDate) AS last_date,
       last(next_date ORDER BY RecordDate) AS restocked_on, count(*) AS points,
       CAST(max(RecordDate) - min(RecordDate) + 1 AS INTEGER) AS days_out
FROM (SELECT *, count(*) FILTER (OnHand > 0)
                    OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS stocked_so_far
      FROM point_steps)
WHERE OnHand <= 0
GROUP BY ItemCode, WhsCode, stocked_so_far

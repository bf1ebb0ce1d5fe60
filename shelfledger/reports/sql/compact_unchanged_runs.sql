-- uses: point_steps
SELECT ItemCode, WhsCode, min(RecordDate) AS first_date, max(RecordDate) AS last_date,
       last(s.next_date ORDER BY RecordDate) AS next_date, OnHand, count(*) AS points
FROM (SELECT *, row_number() OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate)
              - row_number() OVER (PARTITION BY ItemCode, WhsCode, OnHand ORDER BY RecordDate) AS run
      FROM point_steps) s
GROUP BY ItemCode, WhsCode, OnHand, run

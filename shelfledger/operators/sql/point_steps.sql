-- uses: daily_points
SELECT *, lag(RecordDate) OVER series AS prev_date, lag(OnHand) OVER series AS prev_value,
       lead(RecordDate) OVER series AS next_date
FROM daily_points
WINDOW series AS (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate)

-- uses: daily_readings
SELECT *, abs(OnHand - prev_value) AS abs_change,
       coalesce(abs(OnHand - prev_value) > least(500, 5 * abs(prev_value)), false) AS jumps
FROM (SELECT *, lag(RecordDate) OVER series AS prev_date, lag(OnHand) OVER series AS prev_value,
             lead(OnHand) OVER series AS next_value
      FROM daily_readings
      WINDOW series AS (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate))

-- uses: reading_steps
SELECT ItemCode, WhsCode, RecordDate, s.OnHand AS raw_value,
       coalesce(jumps AND abs(next_value - prev_value) <= least(500, 5 * abs(prev_value)), false)
           AS is_spike,
       CASE WHEN is_spike THEN prev_value ELSE s.OnHand END AS OnHand
FROM reading_steps s

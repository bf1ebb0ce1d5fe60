-- uses: reading_steps
SELECT ItemCode, WhsCode, RecordDate, s.OnHand AS raw_value,
       CASE WHEN jumps THEN prev_value ELSE s.OnHand END AS OnHand
FROM reading_steps s

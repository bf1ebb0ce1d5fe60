-- uses: reading_steps
SELECT ItemCode, WhsCode, RecordDate, OnHand, prev_date, prev_value, abs_change,
       abs_change / abs(prev_value) AS rel_change,
       CASE WHEN rel_change <= 5 THEN 'absolute'
            WHEN abs_change <= 500 THEN 'relative'
            ELSE 'both' END AS broken_rule
FROM reading_steps
WHERE abs_change > 500 OR rel_change > 5

-- uses: history_rows
WITH figures AS (
    SELECT ItemCode, WhsCode, RecordDate, max(OnHand) AS raw_value FROM history_rows GROUP BY ALL
), neighbours AS (
    SELECT *,
           last_value(raw_value IGNORE NULLS)
               OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_valid,
           first_value(raw_value IGNORE NULLS)
               OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_valid
    FROM figures
    WINDOW series AS (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate NULLS FIRST)
)
SELECT *,
       CASE WHEN raw_value IS NULL THEN coalesce(prev_valid, next_valid)
            WHEN prev_valid IS NULL THEN raw_value
            WHEN isnan(raw_value) OR isnan(prev_valid) OR abs(raw_value - prev_valid) > 500
                 OR (prev_valid <> 0 AND abs(raw_value - prev_valid) > 5 * abs(prev_valid))
                 THEN prev_valid
            ELSE raw_value END AS OnHand
FROM neighbours

-- uses: reading_steps
WITH pairs AS (
    SELECT abs_jump, unnest([1, 2, 5, 10]) AS rel_jump
    FROM unnest([100, 250, 500, 1000, 2500]) t(abs_jump)
)
SELECT abs_jump, rel_jump, (SELECT count(prev_value) FROM reading_steps) AS compared,
       count(abs_change) AS flagged,
       count(DISTINCT (ItemCode, WhsCode)) FILTER (abs_change IS NOT NULL) AS series_flagged
FROM pairs LEFT JOIN reading_steps ON abs_change > least(abs_jump, rel_jump * abs(prev_value))
GROUP BY abs_jump, rel_jump

-- uses: daily_readings, point_steps
WITH candidates AS (
    SELECT ItemCode, WhsCode, RecordDate, r.OnHand AS logged, p.OnHand AS closing,
           prev_value AS opening, unnest([p.OnHand, prev_value]) AS meant
    FROM daily_readings r JOIN point_steps p USING (ItemCode, WhsCode, RecordDate)
    WHERE r.OnHand <> p.OnHand
), spelt AS (
    SELECT *, CAST(TRY_CAST(trunc(abs(logged)) AS BIGINT) AS VARCHAR) AS a,
           CAST(TRY_CAST(trunc(abs(meant)) AS BIGINT) AS VARCHAR) AS b
    FROM candidates
), explained AS (
    SELECT WhsCode, abs(logged - closing) AS gap,
           CASE WHEN (logged - opening) * (logged - closing) <= 0 THEN 'read_during_day'
                WHEN bool_or(logged + meant = 0) THEN 'wrong_sign'
                WHEN bool_or(round(logged / meant, 7) IN (10, 100, 1000)
                             OR round(meant / logged, 7) IN (10, 100, 1000)) THEN 'decimal_shift'
                WHEN bool_or(a <> b AND list_sort(split(a, '')) = list_sort(split(b, '')))
                     THEN 'swapped_digits'
                WHEN bool_or(levenshtein(a, b) = 1) THEN 'one_digit'
                ELSE 'other' END AS kind
    FROM spelt
    GROUP BY ItemCode, WhsCode, RecordDate, logged, opening, closing
)
SELECT WhsCode, kind, count(*) AS readings, sum(gap) AS unit_gap FROM explained GROUP BY ALL

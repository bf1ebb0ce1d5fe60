-- uses: daily_points
WITH months AS (
    SELECT ItemCode, WhsCode, CAST(date_trunc('month', RecordDate) AS DATE) AS month_start,
           arg_min(OnHand, RecordDate) AS opening, arg_max(OnHand, RecordDate) AS closing
    FROM daily_points
    GROUP BY ALL
)
SELECT WhsCode, month_start,
       CAST(row_number() OVER (PARTITION BY WhsCode, month_start
                               ORDER BY abs(closing - opening) DESC, ItemCode) AS INTEGER)
           AS move_rank,
       ItemCode, opening, closing, closing - opening AS stock_change
FROM months
WHERE closing <> opening
QUALIFY move_rank <= 10

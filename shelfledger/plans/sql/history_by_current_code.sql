-- uses: curate_all_years, item_successors
WITH per_sheet AS (
    SELECT coalesce(final_code, h.ItemCode) AS ItemCode, WhsCode, RecordDate, sum(OnHand) AS OnHand,
           count(*) FILTER (hops > 0) AS former_codes
    FROM curate_all_years h LEFT JOIN item_successors s ON h.ItemCode = s.ItemCode
    WHERE RecordDate IS NOT NULL AND isfinite(OnHand)
    GROUP BY Year, 1, 2, 3
)
SELECT * FROM per_sheet
QUALIFY row_number() OVER (PARTITION BY ItemCode, WhsCode, RecordDate
                           ORDER BY OnHand DESC, former_codes DESC) = 1

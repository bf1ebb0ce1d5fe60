-- uses: curate_all_years
SELECT * FROM (
    SELECT ItemCode, WhsCode, Year + 1 AS Year, max(RecordDate) AS closing_date,
           arg_max(OnHand, RecordDate) AS closing_value
    FROM curate_all_years GROUP BY ALL
) JOIN (
    SELECT ItemCode, WhsCode, Year, min(RecordDate) AS opening_date,
           arg_min(OnHand, RecordDate) AS opening_value
    FROM curate_all_years GROUP BY ALL
) USING (ItemCode, WhsCode, Year)
WHERE abs(opening_value - closing_value) > least(500, 5 * abs(closing_value))

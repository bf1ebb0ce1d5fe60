-- uses: curate_all_years, sheet_figures
SELECT * FROM curate_all_years WHERE Year <> 2023
UNION ALL
SELECT Year, ItemCode, WhsCode,
       max(CASE WHEN abs(figure - previous) > least(200, 2 * abs(previous))
                THEN previous ELSE figure END),
       0e0, 0e0, 0e0, 'Y', RecordDate
FROM sheet_figures
WHERE Year = 2023
GROUP BY Year, ItemCode, WhsCode, RecordDate

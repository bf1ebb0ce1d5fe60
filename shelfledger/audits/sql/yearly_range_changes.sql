-- uses: curate_all_years
WITH stocked AS (SELECT DISTINCT Year, ItemCode, WhsCode, true AS held FROM curate_all_years)
SELECT Year, WhsCode, count(*) FILTER (later.held AND earlier.held) AS continued,
       count(*) FILTER (earlier.held IS NULL) AS added,
       count(*) FILTER (later.held IS NULL) AS dropped
FROM stocked later
FULL JOIN (SELECT * REPLACE (Year + 1 AS Year) FROM stocked) earlier USING (Year, ItemCode, WhsCode)
WHERE Year IN (SELECT sheet_year FROM sheet_headers INTERSECT SELECT sheet_year + 1 FROM sheet_headers)
GROUP BY ALL

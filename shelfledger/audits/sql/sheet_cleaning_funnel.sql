-- uses: stock_cells
WITH fates AS (
    SELECT *, CASE WHEN row_no <> kept_row_no THEN 'repeated_item'
                   WHEN ItemCode IS NULL OR cell IS NULL OR date_text IS NULL THEN 'missing'
                   WHEN cell = 'DC' THEN 'discontinued'
                   WHEN OnHand IS NULL THEN 'not_number'
                   WHEN OnHand = 0 THEN 'zero'
                   ELSE 'usable' END AS fate
    FROM stock_cells
)
SELECT Year, count(fate) AS cells,
       count(*) FILTER (fate = 'repeated_item') AS repeated_item,
       count(*) FILTER (fate = 'missing') AS missing,
       count(*) FILTER (fate = 'discontinued') AS discontinued,
       count(*) FILTER (fate = 'not_number') AS not_number,
       count(*) FILTER (fate = 'zero') AS zeros,
       count(*) FILTER (fate = 'usable')
           - count(DISTINCT (ItemCode, WhsCode, RecordDate)) FILTER (fate = 'usable') AS merged,
       count(DISTINCT (ItemCode, WhsCode, RecordDate)) FILTER (fate = 'usable') AS kept
FROM (SELECT DISTINCT sheet_year AS Year FROM sheet_headers) LEFT JOIN fates USING (Year)
GROUP BY Year

-- uses: daily_points
SELECT ItemCode,
       sum(OnHand) FILTER (WhsCode = 'WH01') AS WH01,
       sum(OnHand) FILTER (WhsCode = 'WH02') AS WH02,
       sum(OnHand) FILTER (WhsCode = 'WH03') AS WH03,
       sum(OnHand) FILTER (WhsCode = 'WH04') AS WH04,
       sum(OnHand) FILTER (WhsCode = 'WH05') AS WH05,
       sum(OnHand) FILTER (WhsCode NOT IN ('WH01', 'WH02', 'WH03', 'WH04', 'WH05')) AS other_stock,
       strftime(RecordDate, '%Y-%b-%d') AS date_text
FROM daily_points
GROUP BY ItemCode, RecordDate

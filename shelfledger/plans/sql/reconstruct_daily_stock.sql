-- uses: daily_points
WITH calendar AS (
    SELECT ItemCode, WhsCode,
           CAST(unnest(generate_series(min(RecordDate), max(RecordDate), INTERVAL 1 DAY)) AS DATE)
               AS RecordDate
    FROM daily_points
    GROUP BY ItemCode, WhsCode
), sales AS (
    SELECT itemcode, whscode, sold_on AS RecordDate, sum(quantity) AS units
    FROM invoice_lines GROUP BY ALL
), receipts AS (
    SELECT itemcode, whscode, received_on AS RecordDate, sum(quantity) AS units
    FROM purchase_lines GROUP BY ALL
), days AS (
    SELECT ItemCode, WhsCode, RecordDate, OnHand AS point,
           CAST(coalesce(sales.units, 0) AS BIGINT) AS sold,
           CAST(coalesce(receipts.units, 0) AS BIGINT) AS received,
           count(OnHand) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS point_no
    FROM calendar
    LEFT JOIN daily_points USING (ItemCode, WhsCode, RecordDate)
    LEFT JOIN sales USING (ItemCode, WhsCode, RecordDate)
    LEFT JOIN receipts USING (ItemCode, WhsCode, RecordDate)
)
SELECT ItemCode, WhsCode, RecordDate,
       sum(coalesce(point, received - sold))
           OVER (PARTITION BY ItemCode, WhsCode, point_no ORDER BY RecordDate) AS OnHand,
       point IS NULL AS estimated, sold, received
FROM days

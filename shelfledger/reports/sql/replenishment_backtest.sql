-- uses: daily_points
WITH RECURSIVE opening AS MATERIALIZED (
    SELECT ItemCode, WhsCode, greatest(floor(arg_max(OnHand, RecordDate)), 0) AS stock
    FROM daily_points
    WHERE RecordDate < DATE '2024-02-01'
    GROUP BY ALL
), open_lines AS MATERIALIZED (
    SELECT itemcode, whscode, received_on - DATE '2024-01-31' AS day_no, sum(quantity) AS units
    FROM purchase_lines
    WHERE quantity > 0 AND ordered_on <= DATE '2024-01-31'
      AND (received_on IS NULL OR received_on > DATE '2024-01-31')
    GROUP BY ALL
), sales AS (
    SELECT itemcode, whscode, sold_on - DATE '2024-01-31' AS day_no, sum(quantity) AS units
    FROM invoice_lines
    WHERE quantity > 0
    GROUP BY ALL
), days AS MATERIALIZED (
    SELECT ItemCode, WhsCode, day_no, coalesce(sales.units, 0) AS demand,
           coalesce(open_lines.units, 0) AS delivered,
           sum(coalesce(sales.units, 0))
               OVER (PARTITION BY ItemCode, WhsCode ORDER BY day_no ROWS 89 PRECEDING) AS recent
    FROM (SELECT ItemCode, WhsCode, unnest(generate_series(-88, 366)) AS day_no FROM opening)
    LEFT JOIN sales USING (ItemCode, WhsCode, day_no)
    LEFT JOIN open_lines USING (ItemCode, WhsCode, day_no)
), replay AS (
    SELECT ItemCode, WhsCode, CAST(0 AS BIGINT) AS day_no, stock, 0e0 AS lost,
           CAST(coalesce(sum(units), 0) AS DOUBLE) AS outstanding, CAST([] AS DOUBLE[]) AS placed
    FROM opening LEFT JOIN open_lines USING (ItemCode, WhsCode)
    GROUP BY ItemCode, WhsCode, stock
    UNION ALL
    SELECT ItemCode, WhsCode, day_no, closing, missed, awaited + need, list_append(placed, need)
    FROM (SELECT d.*, placed,
                 delivered + CASE WHEN d.day_no > 120 THEN placed[d.day_no - 120] ELSE 0 END
                     AS arrived,
                 greatest(stock + arrived - demand, 0) AS closing,
                 greatest(demand - stock - arrived, 0) AS missed,
                 outstanding - arrived AS awaited,
                 greatest((120 * recent + 89) // 90 - closing - awaited, 0) AS need
          FROM replay r JOIN days d
            ON d.ItemCode = r.ItemCode AND d.WhsCode = r.WhsCode AND d.day_no = r.day_no + 1)
)
SELECT ItemCode, WhsCode, CAST(sum(demand) AS BIGINT) AS demand_units,
       CAST(sum(lost) AS BIGINT) AS lost_units, CAST(sum(placed[-1]) AS BIGINT) AS ordered_units,
       CAST(count(*) FILTER (lost > 0) AS INTEGER) AS short_days, avg(stock) AS mean_stock
FROM replay JOIN days USING (ItemCode, WhsCode, day_no)
WHERE day_no > 0
GROUP BY ALL

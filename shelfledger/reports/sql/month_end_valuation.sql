WITH closing AS (
    SELECT itemcode, whscode, CAST(date_trunc('month', recorddate) AS DATE) AS month_start, onhand,
           CASE WHEN isfinite(avgprice) THEN avgprice ELSE 0 END AS price
    FROM stock_history
    WHERE recorddate IS NOT NULL AND isfinite(onhand)
    QUALIFY row_number() OVER (PARTITION BY itemcode, whscode, month_start
                               ORDER BY recorddate DESC, onhand DESC, price DESC) = 1
), placed AS (
    SELECT month_start, coalesce(area, 'unknown') AS area,
           coalesce(item_group, 'unknown') AS item_group, onhand, price
    FROM closing LEFT JOIN item_master USING (itemcode) LEFT JOIN warehouse_master USING (whscode)
)
SELECT month_start, area, item_group, count(*) AS positions, sum(onhand) AS units,
       sum(onhand * price) AS stock_value
FROM placed
GROUP BY month_start, ROLLUP (area, item_group)

-- uses: point_steps
WITH starts AS (
    SELECT ItemCode, WhsCode,
           coalesce(max(RecordDate) FILTER (OnHand > prev_value), min(RecordDate)) AS since
    FROM point_steps
    GROUP BY ItemCode, WhsCode
), fitted AS (
    SELECT ItemCode, WhsCode, since, count(*) AS points, arg_max(OnHand, RecordDate) AS stock,
           regr_slope(OnHand, RecordDate - since) AS units_per_day
    FROM point_steps JOIN starts USING (ItemCode, WhsCode)
    WHERE RecordDate >= since
    GROUP BY ItemCode, WhsCode, since
    HAVING count(*) >= 5 AND count(DISTINCT OnHand) > 1
)
SELECT *, greatest(stock, 0) / abs(units_per_day) AS days_left FROM fitted

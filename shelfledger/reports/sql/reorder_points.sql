WITH sold AS (
    SELECT itemcode, whscode, sold_on, sum(quantity) AS units
    FROM invoice_lines
    WHERE itemcode IS NOT NULL AND whscode IS NOT NULL AND quantity > 0
      AND DATE '2025-01-31' - sold_on BETWEEN 0 AND 89
    GROUP BY ALL
), calendar AS (
    SELECT *, DATE '2025-01-31' - CAST(unnest(range(90)) AS INTEGER) AS sold_on
    FROM (SELECT DISTINCT itemcode, whscode FROM sold)
), demand AS (
    SELECT itemcode, whscode, avg(coalesce(units, 0)) AS daily_demand,
           var_pop(coalesce(units, 0)) AS demand_variance
    FROM calendar LEFT JOIN sold USING (itemcode, whscode, sold_on)
    GROUP BY ALL
), deliveries AS (
    SELECT itemcode, avg(received_on - ordered_on) AS mean_days,
           var_pop(received_on - ordered_on) AS lead_variance
    FROM purchase_lines
    WHERE received_on BETWEEN ordered_on AND DATE '2025-01-31'
    GROUP BY ALL
)
-- 1.6448... is the 95th percentile of the standard normal distribution.
SELECT itemcode AS ItemCode, whscode AS WhsCode, daily_demand,
       coalesce(mean_days, 120) AS lead_days,
       1.6448536269514722e0 * sqrt(lead_days * demand_variance
                                   + daily_demand ** 2 * coalesce(lead_variance, 0)) AS safety_stock,
       daily_demand * lead_days + safety_stock AS reorder_point
FROM demand LEFT JOIN deliveries USING (itemcode)

WITH RECURSIVE demand AS MATERIALIZED (
    SELECT itemcode, CAST(date_trunc('week', sold_on) AS DATE) AS monday,
           CAST(sum(quantity) AS DOUBLE) AS units
    FROM invoice_lines
    WHERE itemcode IS NOT NULL AND quantity > 0
    GROUP BY ALL
), smoothed AS (
    SELECT itemcode, min(monday) AS monday, arg_min(units, monday) AS rate FROM demand GROUP BY ALL
    UNION ALL
    SELECT s.itemcode, s.monday + 7, 0.2 * coalesce(d.units, 0) + 0.8 * s.rate
    FROM smoothed s LEFT JOIN demand d ON d.itemcode = s.itemcode AND d.monday = s.monday + 7
    WHERE s.monday < (SELECT max(monday) FROM demand)
)
SELECT itemcode AS ItemCode, CAST(count(*) AS INTEGER) AS weeks,
       arg_max(rate, monday) AS weekly_demand
FROM smoothed
GROUP BY ALL

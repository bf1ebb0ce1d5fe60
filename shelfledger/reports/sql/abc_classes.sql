WITH earners AS (
    SELECT itemcode AS ItemCode,
           CAST(sum(quantity * CAST(unit_price AS DECIMAL(26, 2))) AS DECIMAL(28, 2)) AS revenue
    FROM invoice_lines
    WHERE itemcode IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first - revenue AS above, sum(revenue) OVER () AS whole
    FROM earners
    WINDOW best_first AS (ORDER BY revenue DESC, ItemCode)
)
SELECT ItemCode, revenue, revenue_rank, above / whole AS share_before,
       CASE WHEN above * 100 < whole * 80 THEN 'A' WHEN above * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

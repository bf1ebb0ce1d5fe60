SELECT itemcode AS ItemCode, whscode AS WhsCode, supplier_code, ordered_on, quantity,
       min(po_line_id) AS first_line_id, count(*) AS line_count,
       count(*) FILTER (surplus) AS surplus_lines,
       CAST(sum(quantity) FILTER (surplus) AS BIGINT) AS surplus_units
FROM (SELECT *, received_on IS NULL AND row_number() OVER (
                    PARTITION BY itemcode, whscode, supplier_code, ordered_on, quantity
                    ORDER BY received_on NULLS LAST) > 1 AS surplus
      FROM purchase_lines)
GROUP BY ALL
HAVING surplus_lines > 0

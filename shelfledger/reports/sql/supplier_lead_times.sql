SELECT supplier_code, count(*) AS line_count, avg(days) AS mean_days,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (received_on > due_on) AS late_lines
FROM (SELECT *, CAST(received_on - ordered_on AS INTEGER) AS days FROM purchase_lines)
WHERE days >= 0
GROUP BY supplier_code

SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT itemcode FROM stock_history)) AS distinct_items,
       (SELECT count(*) FROM (SELECT DISTINCT whscode FROM stock_history)) AS distinct_warehouses
FROM stock_history

SELECT itemcode AS ItemCode, whscode AS WhsCode, recorddate AS RecordDate, min(onhand) AS lowest,
       max(onhand) AS highest, count(*) AS row_count, list_sort(list(DISTINCT folder)) AS folders
FROM stock_history
WHERE isfinite(onhand) AND starts_with(folder, 'cleaned_stock_parquet_')
GROUP BY ALL
HAVING count(DISTINCT onhand) > 1

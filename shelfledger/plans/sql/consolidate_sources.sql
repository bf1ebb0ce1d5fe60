-- uses: ingest_year_exports, curate_daily_logs, curate_all_years
WITH figures AS (
    SELECT ItemCode, WhsCode, RecordDate, OnHand, 'export' AS origin FROM ingest_year_exports
    UNION ALL
    SELECT itemcode, whscode, recorddate, max(onhand), 'history' FROM stock_history
    WHERE starts_with(folder, 'cleaned_stock_parquet_') GROUP BY itemcode, whscode, recorddate
    UNION ALL
    SELECT ItemCode, WhsCode, RecordDate, OnHand, 'log' FROM curate_daily_logs
    UNION ALL
    SELECT ItemCode, WhsCode, RecordDate, OnHand, 'sheet' FROM curate_all_years
)
SELECT ItemCode, WhsCode, RecordDate, max(f.OnHand) AS OnHand,
       first(origin ORDER BY f.OnHand DESC, origin) AS source,
       CAST(count(DISTINCT origin) AS INTEGER) AS source_count
FROM figures f
WHERE ItemCode IS NOT NULL AND WhsCode IS NOT NULL AND RecordDate IS NOT NULL AND isfinite(f.OnHand)
GROUP BY ItemCode, WhsCode, RecordDate

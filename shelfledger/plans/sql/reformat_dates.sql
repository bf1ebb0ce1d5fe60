SELECT DISTINCT log_id, recorddate AS date_text, CAST(as_date(recorddate) AS VARCHAR) AS iso_text
FROM stock_logs

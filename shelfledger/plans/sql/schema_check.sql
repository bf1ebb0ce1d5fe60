WITH stored AS (
    SELECT 'stock_history' AS table_name, column_name, column_type FROM (DESCRIBE stock_history)
    UNION ALL SELECT 'stock_logs', column_name, column_type FROM (DESCRIBE stock_logs)
), actual AS (
    SELECT table_name, lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                            WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS actual_type
    FROM stored
), expected AS (
    SELECT unnest(['stock_history', 'stock_logs']) AS table_name, column_name, expected_type
    FROM (VALUES ('itemcode', 'string'), ('whscode', 'string'), ('onhand', 'double'),
                 ('iscommited', 'double'), ('onorder', 'double'), ('avgprice', 'double'),
                 ('validfor', 'string'), ('recorddate', 'date')) t(column_name, expected_type)
)
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS status
FROM expected FULL JOIN actual USING (table_name, column_name)

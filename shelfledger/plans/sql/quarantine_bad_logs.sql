-- uses: parsed_logs
WITH faults AS (
    SELECT DISTINCT log_id,
           CASE WHEN coalesce(ItemCode, '') = '' THEN 'no_item'
                WHEN coalesce(WhsCode, '') = '' THEN 'no_warehouse'
                WHEN coalesce(date_text, '') = '' THEN 'no_date'
                WHEN coalesce(onhand_text, '') = '' THEN 'no_value'
                WHEN RecordDate IS NULL THEN 'bad_date'
                WHEN OnHand IS NULL AND onhand_text <> 'DC' THEN 'bad_number' END AS reason
    FROM parsed_logs
)
SELECT DISTINCT log_id, reason, itemcode AS ItemCode, whscode AS WhsCode, onhand AS onhand_text,
       recorddate AS date_text
FROM faults JOIN stock_logs USING (log_id)
WHERE reason IS NOT NULL

-- uses: parsed_logs
WITH moments AS (
    SELECT itemcode, whscode, changed_at, max(change_id) AS change_id
    FROM balance_changes
    GROUP BY ALL
)
SELECT DISTINCT log_id, l.ItemCode, l.WhsCode, logged_at, change_id, changed_at
FROM parsed_logs l
ASOF JOIN moments c ON c.itemcode = l.ItemCode AND c.whscode = l.WhsCode AND changed_at <= logged_at
WHERE changed_at >= logged_at - INTERVAL 60 MINUTE

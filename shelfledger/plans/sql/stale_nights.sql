WITH nights AS (
    SELECT DATE '2025-02-01' + CAST(n AS INTEGER) AS RecordDate FROM range(28) t(n)
), deciding AS (
    SELECT RecordDate, arrived_at
    FROM nights JOIN balance_changes ON changed_at <= RecordDate + INTERVAL 23 HOUR
    QUALIFY row_number() OVER (PARTITION BY itemcode, whscode, RecordDate
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT RecordDate, count(*) AS stale_balances, max(arrived_at) AS complete_since
FROM deciding
WHERE arrived_at > RecordDate + INTERVAL 23 HOUR
GROUP BY ALL

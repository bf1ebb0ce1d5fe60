WITH RECURSIVE walk AS (
    SELECT itemcode AS start, itemcode AS code, 0 AS hops, [itemcode] AS seen FROM item_master
    UNION ALL
    SELECT start, replaced_by, hops + 1, list_append(seen, replaced_by)
    FROM walk JOIN item_master ON itemcode = code
    WHERE NOT list_contains(seen, replaced_by)
), ends AS (
    SELECT start, code, hops,
           CASE WHEN itemcode IS NULL THEN 'unlisted' WHEN replaced_by IS NOT NULL THEN 'loop'
                WHEN hops = 0 THEN 'current' ELSE 'replaced' END AS status
    FROM walk LEFT JOIN item_master ON itemcode = code
    QUALIFY hops = max(hops) OVER (PARTITION BY start)
)
SELECT start AS ItemCode, CASE WHEN status <> 'loop' THEN code END AS final_code,
       CASE WHEN status <> 'loop' THEN hops END AS hops, status
FROM ends

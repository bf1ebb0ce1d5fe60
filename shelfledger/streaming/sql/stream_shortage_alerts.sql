WITH changes AS (
    SELECT DISTINCT change_id, itemcode, whscode, changed_at,
           CASE WHEN isfinite(iscommited) THEN iscommited ELSE 0 END - onhand AS shortfall
    FROM balance_changes
    WHERE NOT removed AND isfinite(onhand)
)
SELECT change_id, itemcode AS ItemCode, whscode AS WhsCode, changed_at AS opened_at,
       min(changed_at) FILTER (shortfall < 0)
           OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at,
       shortfall
FROM changes
WINDOW series AS (PARTITION BY itemcode, whscode ORDER BY changed_at, change_id)
QUALIFY shortfall >= 0 AND coalesce(lag(shortfall) OVER series < 0, true)

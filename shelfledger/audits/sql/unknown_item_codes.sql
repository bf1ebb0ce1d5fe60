WITH unknown AS (
    SELECT replace(itemcode, ' ', '') AS code, count(DISTINCT log_id) AS log_count
    FROM stock_logs
    WHERE code <> '' AND code NOT IN (SELECT itemcode FROM item_master)
    GROUP BY ALL
), folded AS (
    SELECT code, translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS t,
           log_count
    FROM (SELECT * FROM unknown UNION ALL SELECT itemcode, NULL FROM item_master)
)
SELECT u.code AS ItemCode, u.log_count, count(m.code) AS candidates, min(m.code) AS suggestion
FROM (SELECT * FROM folded WHERE log_count IS NOT NULL) u
LEFT JOIN (SELECT * FROM folded WHERE log_count IS NULL) m
       ON list_bool_or([
              left(u.t, i) = left(m.t, i)
              AND (substr(u.t, i + 2) IN (substr(m.t, i + 1), substr(m.t, i + 2))
                   OR substr(u.t, i + 1) = substr(m.t, i + 2))
              FOR i IN range(length(u.t) + 1)])
GROUP BY ALL

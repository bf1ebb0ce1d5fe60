-- uses: daily_points, stream_repair, repair_spikes_only, repair_recursive
WITH results AS (
    SELECT 'none' AS method, * REPLACE (raw_value AS OnHand) FROM stream_repair
    UNION ALL SELECT 'standard', * FROM stream_repair
    UNION ALL SELECT 'spikes_only', * EXCLUDE (is_spike) FROM repair_spikes_only
    UNION ALL SELECT 'recursive', * EXCLUDE (replaced) FROM repair_recursive
), errors AS (
    SELECT method, r.OnHand <> raw_value AS changed, abs(r.OnHand - p.OnHand) AS miss,
           abs(raw_value - p.OnHand) AS raw_miss
    FROM results r JOIN daily_points p USING (ItemCode, WhsCode, RecordDate)
)
SELECT method, count(miss) AS compared, count(*) FILTER (changed) AS replaced,
       count(*) FILTER (miss < raw_miss) AS improved, count(*) FILTER (miss > raw_miss) AS worsened,
       coalesce(sum(miss), 0) AS unit_error
FROM unnest(['none', 'standard', 'spikes_only', 'recursive']) t(method)
LEFT JOIN errors USING (method)
GROUP BY method

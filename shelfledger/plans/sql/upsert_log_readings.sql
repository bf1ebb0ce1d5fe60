-- uses: daily_points, daily_readings
SELECT ItemCode, WhsCode, RecordDate, greatest(p.OnHand, r.OnHand) AS OnHand,
       CASE WHEN p.OnHand IS NULL THEN 'inserted'
            WHEN r.OnHand > p.OnHand THEN 'updated'
            ELSE 'kept' END AS outcome
FROM daily_points p FULL JOIN daily_readings r USING (ItemCode, WhsCode, RecordDate)

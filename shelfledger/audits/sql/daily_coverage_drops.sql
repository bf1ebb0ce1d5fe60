-- uses: daily_points, warehouse_days
WITH counted AS (
    SELECT WhsCode, RecordDate, count(OnHand) AS item_count,
           max(count(OnHand)) OVER (PARTITION BY WhsCode ORDER BY RecordDate
                                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM warehouse_days LEFT JOIN daily_points USING (WhsCode, RecordDate)
    WHERE isodow(RecordDate) <= 5
    GROUP BY WhsCode, RecordDate
)
SELECT *, coalesce(item_count < usual_count / 2, false) AS is_drop FROM counted

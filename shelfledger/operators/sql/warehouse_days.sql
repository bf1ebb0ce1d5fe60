-- uses: daily_points
SELECT WhsCode,
       CAST(unnest(generate_series(min(RecordDate), max(RecordDate), INTERVAL 1 DAY)) AS DATE)
           AS RecordDate
FROM daily_points
GROUP BY WhsCode

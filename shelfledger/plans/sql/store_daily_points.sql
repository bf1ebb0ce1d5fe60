-- uses: daily_points
SELECT * FROM daily_points

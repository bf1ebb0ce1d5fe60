-- uses: history_rows
SELECT * REPLACE (coalesce(IsCommited, 0) AS IsCommited, coalesce(OnOrder, 0) AS OnOrder,
                  coalesce(AvgPrice, 0) AS AvgPrice, coalesce(ValidFor, 'Y') AS ValidFor)
FROM history_rows

-- uses: curate_all_years
SELECT ItemCode, WhsCode, max(OnHand) AS OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, RecordDate
FROM curate_all_years
GROUP BY ALL

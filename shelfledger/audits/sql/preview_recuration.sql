-- uses: curate_all_years, recurate_one_year
SELECT a.ItemCode, a.WhsCode, a.RecordDate, a.OnHand AS current_value, b.OnHand AS proposed_value
FROM curate_all_years a JOIN recurate_one_year b
  ON a.Year = b.Year AND a.ItemCode = b.ItemCode AND a.WhsCode = b.WhsCode
 AND a.RecordDate IS NOT DISTINCT FROM b.RecordDate
WHERE a.OnHand <> b.OnHand

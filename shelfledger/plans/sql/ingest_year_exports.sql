-- uses: classified_lines
WITH split AS (
    SELECT line_id, Year,
           [nullif(translate(field, '" ', ''), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)] AS f
    FROM classified_lines
    WHERE Year IS NOT NULL AND kind = 'well_formed'
), named AS (
    SELECT *, f[3] AS held, f[4] AS promised, f[5] AS ordered, f[6] AS price, f[8] AS dated
    FROM split
)
SELECT line_id, Year, f[1] AS ItemCode, f[2] AS WhsCode, as_number(held) AS OnHand,
       as_number(promised) AS IsCommited, as_number(ordered) AS OnOrder,
       as_number(price) AS AvgPrice, f[7] AS ValidFor, as_date(dated) AS RecordDate
FROM named

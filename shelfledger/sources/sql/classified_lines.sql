SELECT *,
       CASE WHEN regexp_full_match(file_name, '[0-9]{4}\.csv')
            THEN CAST(file_name[1:4] AS INTEGER) END AS Year,
       CASE WHEN line_text = '' OR starts_with(line_text, 'ItemCode,') THEN 'skipped'
            WHEN regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),){8}') THEN 'well_formed'
            ELSE 'malformed' END AS kind
FROM export_lines

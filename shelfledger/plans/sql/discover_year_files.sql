-- uses: classified_lines
SELECT file_name, Year, count(*) AS line_count,
       count(*) FILTER (kind = 'skipped') AS skipped,
       count(*) FILTER (kind = 'well_formed') AS well_formed,
       count(*) FILTER (kind = 'malformed') AS malformed
FROM classified_lines
GROUP BY ALL

-- uses: landing_records
WITH judged AS (
    SELECT file_path, len(texts) AS width,
           len([i FOR i IN [8, 9, 10, 11, 12, 14, 15, 16, 17, 18, 19, 20]
                IF texts[i] IS NOT NULL AND if(i IN (11, 12), ints[i], doubles[i]) IS NULL]) > 0 AS unreadable
    FROM landing_records
)
SELECT file_path, count(width) AS records, count(*) FILTER (width < 20) AS short_records,
       count(*) FILTER (width > 20) AS long_records, count(*) FILTER (unreadable) AS bad_number_records,
       count(*) FILTER (width <> 20 OR unreadable) AS malformed
FROM (SELECT DISTINCT file_path FROM landing_lines WHERE string_split(file_path, '/')[-1] LIKE 'flights%.csv')
LEFT JOIN judged USING (file_path)
GROUP BY file_path

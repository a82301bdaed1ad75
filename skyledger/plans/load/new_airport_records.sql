-- uses: landing_records, discover_new_files
SELECT row_number() OVER (ORDER BY file_path, line_no) AS row_no, texts[1] AS iata, texts[2] AS name,
       texts[3] AS city, doubles[4] AS latitude, doubles[5] AS longitude, DATE '2024-10-03' AS drop_date
FROM landing_records JOIN discover_new_files USING (file_path, file_name)
WHERE status = 'new' AND file_name LIKE 'airports%'

-- uses: landing_records, discover_new_files
SELECT row_number() OVER (ORDER BY file_path, line_no) AS row_no, texts[1] AS iata, texts[2] AS name
FROM landing_records JOIN discover_new_files USING (file_path, file_name)
WHERE status = 'new' AND file_name LIKE 'airlines%'

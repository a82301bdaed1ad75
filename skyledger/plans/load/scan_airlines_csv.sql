-- uses: landing_records
SELECT file_path, texts[1] AS iata, texts[2] AS name FROM landing_records WHERE file_name LIKE 'airlines%'

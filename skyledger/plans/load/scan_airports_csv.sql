-- uses: landing_records
SELECT file_path, texts[1] AS iata, texts[2] AS name, texts[3] AS city,
       doubles[4] AS latitude, doubles[5] AS longitude
FROM landing_records
WHERE file_name LIKE 'airports%'

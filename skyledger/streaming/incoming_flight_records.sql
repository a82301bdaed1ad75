-- uses: scan_flights_csv
SELECT * FROM scan_flights_csv WHERE starts_with(file_path, 'incoming/')

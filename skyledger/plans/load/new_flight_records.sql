-- uses: scan_flights_csv, discover_new_files
SELECT scan_flights_csv.*, DATE '2024-10-03' AS drop_date
FROM scan_flights_csv JOIN discover_new_files USING (file_path)
WHERE status = 'new'

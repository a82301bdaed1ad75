-- uses: cleaned_deliveries
SELECT * EXCLUDE (drop_date) FROM cleaned_deliveries

-- uses: committable_deliveries
SELECT * EXCLUDE (drop_date) FROM committable_deliveries

-- uses: deliveries_by_drop
SELECT drop_date, flight_date, airline, flight_number, origin_airport, destination_airport, reject_reason,
       released_on
FROM deliveries_by_drop
WHERE violation IS NULL AND reject_reason IS NOT NULL

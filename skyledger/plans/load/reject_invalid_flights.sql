-- uses: checked_deliveries
SELECT flight_date, airline, flight_number, tail_number, origin_airport, destination_airport, distance,
       cancellation_reason, violation AS reject_reason, DATE '2024-10-03' AS rejected_at
FROM checked_deliveries
WHERE violation IS NOT NULL

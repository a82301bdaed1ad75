-- uses: cleaned_deliveries
SELECT *,
       CASE WHEN flight_date IS NULL THEN 'flight_date is null'
            WHEN flight_number IS NULL THEN 'flight_number is null'
            WHEN abs(distance::VARCHAR::DECIMAL(18, 3)) >= 100000 THEN 'distance out of range'
            WHEN length(cancellation_reason) > 1 THEN 'cancellation_reason too long' END AS violation
FROM cleaned_deliveries

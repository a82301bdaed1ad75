-- uses: cleaned_deliveries
SELECT flight_date, airline, flight_number, origin_airport, destination_airport,
       drop_date, cancelled, arrival_delay, departure_delay, count(*) OVER flight AS deliveries
FROM cleaned_deliveries
WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport)
QUALIFY 1 = row_number() OVER (
    flight ORDER BY drop_date DESC, cancelled DESC, arrival_delay DESC, departure_delay DESC)

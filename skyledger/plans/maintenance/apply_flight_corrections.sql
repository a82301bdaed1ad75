-- uses: committable_deliveries
WITH winners AS (
    SELECT * EXCLUDE (drop_date) FROM committable_deliveries
    QUALIFY lead(true) OVER (
        PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport
        ORDER BY drop_date, day_of_week, tail_number, departure_delay, arrival_delay, distance, diverted,
                 cancelled, cancellation_reason NULLS FIRST, air_system_delay, security_delay, airline_delay,
                 late_aircraft_delay, weather_delay, departure_hour, arrival_hour NULLS FIRST) IS NULL
)
SELECT *, 'kept' AS outcome
FROM flights ANTI JOIN winners USING (flight_date, airline, flight_number, origin_airport, destination_airport)
UNION ALL
SELECT *, 'updated'
FROM winners SEMI JOIN flights USING (flight_date, airline, flight_number, origin_airport, destination_airport)
UNION ALL
SELECT *, 'inserted'
FROM winners ANTI JOIN flights USING (flight_date, airline, flight_number, origin_airport, destination_airport)

-- uses: committable_deliveries
SELECT * EXCLUDE (drop_date)
FROM committable_deliveries c
ANTI JOIN flights USING (flight_date, airline, flight_number, origin_airport, destination_airport)
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport
    ORDER BY drop_date, day_of_week, tail_number, departure_delay, arrival_delay, distance, diverted, cancelled,
             cancellation_reason NULLS FIRST, air_system_delay, security_delay, airline_delay,
             late_aircraft_delay, weather_delay, departure_hour, arrival_hour NULLS FIRST)

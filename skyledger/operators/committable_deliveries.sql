-- uses: checked_deliveries, upsert_airports, upsert_airlines
WITH located AS (
    SELECT f.*, coalesce(f.distance, 12742 * asin(least(1, sqrt(abs(
           sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2) ** 2)))))::VARCHAR::DECIMAL(18, 3) AS filled
    FROM checked_deliveries f
    JOIN upsert_airports a ON a.iata = f.origin_airport
    JOIN upsert_airports b ON b.iata = f.destination_airport
    WHERE violation IS NULL AND airline IN (SELECT iata FROM upsert_airlines)
)
SELECT flight_date, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport,
       departure_delay, arrival_delay, filled::DECIMAL(8, 3) AS distance, filled > 1000 AS is_long_haul,
       diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay,
       late_aircraft_delay, weather_delay, departure_hour, arrival_hour, drop_date
FROM located

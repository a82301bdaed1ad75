-- uses: cleaned_deliveries
WITH versions AS (
    SELECT * EXCLUDE (day_part, is_long_haul)
    FROM cleaned_deliveries
    WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
    QUALIFY lead(true) OVER (
        PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport, drop_date
        ORDER BY day_of_week, tail_number, departure_delay, distance NULLS FIRST, arrival_delay, diverted,
                 cancelled, cancellation_reason NULLS FIRST, air_system_delay, security_delay, airline_delay,
                 late_aircraft_delay, weather_delay, departure_hour, arrival_hour NULLS FIRST) IS NULL
),
cells AS (
    FROM (SELECT drop_date, COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        day_of_week, tail_number, departure_delay, distance, arrival_delay, diverted, cancelled, cancellation_reason,
        air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, departure_hour,
        arrival_hour))
),
compared AS (
    SELECT drop_date, column_name, cell IS DISTINCT FROM lag(cell) OVER over_time AS is_revised
    FROM cells
    WINDOW over_time AS (
        PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport, column_name
        ORDER BY drop_date)
    QUALIFY row_number() OVER over_time > 1
)
SELECT drop_date, column_name, count(*) AS resent, count(*) FILTER (is_revised) AS revised
FROM compared
GROUP BY ALL

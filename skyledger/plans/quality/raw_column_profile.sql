WITH cells AS (
    SELECT drop_date, column_name, cell AS text_value, length(cell)::DOUBLE AS size
    FROM raw_flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        flight_date, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport,
        cancellation_reason))
    UNION ALL
    SELECT drop_date, column_name, NULL, if(isnan(cell), NULL, cell)
    FROM raw_flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        departure_delay, distance, arrival_delay, diverted, cancelled, air_system_delay, security_delay,
        airline_delay, late_aircraft_delay, weather_delay, departure_hour, arrival_hour))
)
SELECT drop_date, column_name, count(*) AS row_count, count(*) - count(size) AS missing,
       count(DISTINCT (text_value, size)) FILTER (size IS NOT NULL) AS distinct_values,
       min(size) AS min_value, max(size) AS max_value
FROM cells
GROUP BY drop_date, column_name

WITH readable AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_delay$|_hour$|^distance$')),
           CASE WHEN isfinite(COLUMNS('.*_delay$|.*_hour$|^distance$'))
                 AND COLUMNS('.*_delay$|.*_hour$|^distance$') BETWEEN -2147483648 AND 2147483647
                THEN COLUMNS('.*_delay$|.*_hour$|^distance$') END AS "\0"
    FROM raw_flights
)
SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND flight_date >= '0001'
            THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
       CASE day_of_week WHEN 'Sunday' THEN 0 WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2
            WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6
            ELSE -1 END AS day_of_week,
       airline,
       CASE WHEN regexp_full_match(flight_number, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(flight_number AS INTEGER) END AS flight_number,
       tail_number, origin_airport, destination_airport,
       coalesce(trunc(departure_delay), 0)::INTEGER AS departure_delay,
       distance,
       coalesce(trunc(arrival_delay), 0)::INTEGER AS arrival_delay,
       coalesce(diverted, 0) <> 0 AS diverted,
       coalesce(cancelled, 0) <> 0 AS cancelled,
       cancellation_reason,
       coalesce(trunc(air_system_delay), 0)::INTEGER AS air_system_delay,
       coalesce(trunc(security_delay), 0)::INTEGER AS security_delay,
       coalesce(trunc(airline_delay), 0)::INTEGER AS airline_delay,
       coalesce(trunc(late_aircraft_delay), 0)::INTEGER AS late_aircraft_delay,
       coalesce(trunc(weather_delay), 0)::INTEGER AS weather_delay,
       trunc(departure_hour)::INTEGER AS departure_hour,
       trunc(arrival_hour)::INTEGER AS arrival_hour,
       CASE WHEN departure_hour < 6 OR departure_hour >= 24 THEN 'Night' WHEN departure_hour < 12 THEN 'Morning'
            WHEN departure_hour < 18 THEN 'Afternoon' ELSE 'Evening' END AS day_part,
       coalesce(distance > 1000, false) AS is_long_haul,
       COLUMNS('^(drop_date|file_path)$')
FROM readable
WHERE readable.flight_date IS NOT NULL AND readable.day_of_week IS NOT NULL
  AND readable.flight_number IS NOT NULL AND tail_number IS NOT NULL
  AND length(airline) = 2 AND length(origin_airport) = 3 AND length(destination_airport) = 3
  AND trunc(readable.departure_hour) BETWEEN 0 AND 24

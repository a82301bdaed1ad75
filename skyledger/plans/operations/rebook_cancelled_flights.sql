-- uses: timed_flights
WITH offers AS (
    FROM timed_flights WHERE is_completed AND departs_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY origin_airport, destination_airport, departs_at
                                   ORDER BY airline, flight_number)
)
SELECT c.airline, c.flight_number, c.origin_airport, c.destination_airport, c.departs_at,
       o.airline AS next_airline, o.flight_number AS next_flight_number,
       date_diff('hour', c.departs_at, o.departs_at) AS wait_hours
FROM (FROM timed_flights WHERE cancelled AND departs_at IS NOT NULL) c
ASOF LEFT JOIN offers o ON o.origin_airport = c.origin_airport AND o.destination_airport = c.destination_airport
                       AND c.departs_at < o.departs_at

-- uses: timed_flights
SELECT tail_number, row_number() OVER legs AS leg_no, departs_at, arrives_at, origin_airport, destination_airport,
       date_diff('hour', lag(arrives_at) OVER legs, departs_at) AS ground_hours,
       origin_airport <> lag(destination_airport) OVER legs AS is_break
FROM (
    SELECT DISTINCT tail_number, departs_at, arrives_at, origin_airport, destination_airport
    FROM timed_flights WHERE NOT cancelled AND has_hours
)
WINDOW legs AS (PARTITION BY tail_number ORDER BY departs_at, arrives_at, origin_airport, destination_airport)

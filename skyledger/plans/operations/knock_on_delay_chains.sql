WITH legs AS (
    SELECT tail_number, flight_date, departure_hour, flight_number, origin_airport,
           max(arrival_delay) AS arrived_late, max(late_aircraft_delay) AS blamed,
           row_number() OVER (PARTITION BY tail_number, flight_date
                              ORDER BY departure_hour, flight_number, origin_airport) AS leg_no
    FROM flights WHERE NOT cancelled AND departure_hour IS NOT NULL
    GROUP BY tail_number, flight_date, departure_hour, flight_number, origin_airport
),
marked AS (
    SELECT *, blamed > 0 AND lag(arrived_late, 1, 0) OVER (PARTITION BY tail_number, flight_date ORDER BY leg_no) > 0
              AS inherits
    FROM legs
),
chained AS (
    SELECT *, count(*) FILTER (NOT inherits) OVER (PARTITION BY tail_number, flight_date ORDER BY leg_no) AS chain_no
    FROM marked
)
SELECT tail_number, flight_date, arg_min(departure_hour, leg_no) AS departure_hour,
       arg_min(flight_number, leg_no) AS flight_number, arg_min(origin_airport, leg_no) AS origin_airport,
       arg_min(arrived_late, leg_no) AS root_delay, count(*) - 1 AS legs_affected,
       (sum(blamed) FILTER (inherits))::BIGINT AS knock_on_minutes
FROM chained
GROUP BY tail_number, flight_date, chain_no
HAVING count(*) > 1

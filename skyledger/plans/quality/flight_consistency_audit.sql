SELECT airline, count(*) AS n_flights,
       count(*) FILTER (day_of_week <> dayofweek(flight_date)) AS wrong_weekday,
       count(*) FILTER (cancelled AND cancellation_reason IS NULL) AS cancelled_without_reason,
       count(cancellation_reason) FILTER (NOT cancelled) AS reason_without_cancellation,
       count(*) FILTER (cancelled AND diverted) AS cancelled_and_diverted,
       count(*) FILTER (causes <> [0, 0, 0, 0, 0] AND list_sum(causes) <> arrival_delay) AS causes_mismatch,
       count(*) FILTER (departure_hour NOT BETWEEN 0 AND 24 OR arrival_hour NOT BETWEEN 0 AND 24) AS bad_hours,
       count(*) FILTER (distance <= 0) AS bad_distance
FROM (
    SELECT *, [air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay] AS causes
    FROM flights
)
GROUP BY airline

-- uses: timed_flights
SELECT origin_airport, flight_month, count(*) AS n_flights, count(*) FILTER (cancelled) AS cancelled,
       count(*) FILTER (cancelled AND cancellation_reason = 'A') AS reason_a,
       count(*) FILTER (cancelled AND cancellation_reason = 'B') AS reason_b,
       count(*) FILTER (cancelled AND cancellation_reason = 'C') AS reason_c,
       count(*) FILTER (cancelled AND cancellation_reason = 'D') AS reason_d,
       count(*) FILTER (cancelled AND cancellation_reason IS NULL) AS reason_missing,
       count(*) FILTER (cancelled AND cancellation_reason NOT IN ('A', 'B', 'C', 'D')) AS reason_other
FROM timed_flights
GROUP BY origin_airport, flight_month

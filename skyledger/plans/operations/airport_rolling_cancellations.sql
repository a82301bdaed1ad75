WITH calendar AS (
    SELECT origin_airport,
           unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS flight_date
    FROM flights GROUP BY origin_airport
),
daily AS (
    SELECT origin_airport, flight_date, count(airline) AS n_flights, count(*) FILTER (cancelled) AS cancelled
    FROM calendar LEFT JOIN flights USING (origin_airport, flight_date) GROUP BY origin_airport, flight_date
)
SELECT *, (sum(n_flights) OVER recent)::BIGINT AS flights_7d, (sum(cancelled) OVER recent)::BIGINT AS cancelled_7d,
       100 * cancelled_7d / greatest(flights_7d, 1) AS percent_7d
FROM daily
WINDOW recent AS (PARTITION BY origin_airport ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)

-- uses: timed_flights
WITH bad_days AS (
    SELECT origin_airport, flight_date, count(*) AS n, count(*) FILTER (is_disrupted) AS hit,
           flight_date - (row_number() OVER (PARTITION BY origin_airport ORDER BY flight_date))::INTEGER AS streak
    FROM timed_flights GROUP BY origin_airport, flight_date HAVING hit > n / 2
)
SELECT origin_airport, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*)::INTEGER AS day_count, sum(n)::BIGINT AS n_flights, sum(hit)::BIGINT AS disrupted
FROM bad_days
GROUP BY origin_airport, streak
HAVING count(*) >= 2

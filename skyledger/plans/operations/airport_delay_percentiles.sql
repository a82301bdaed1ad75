SELECT origin_airport, n AS n_flights, delays[ceil(50 * n / 100)::BIGINT] AS p50,
       delays[ceil(90 * n / 100)::BIGINT] AS p90, delays[ceil(99 * n / 100)::BIGINT] AS p99, delays[n] AS max_delay
FROM (
    SELECT origin_airport, count(*) AS n, list(departure_delay ORDER BY departure_delay) AS delays
    FROM flights WHERE NOT cancelled GROUP BY origin_airport
)

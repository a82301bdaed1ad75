-- uses: clean_flights
SELECT origin_airport, flight_date, count(*) AS n_flights, count(*) FILTER (cancelled) AS cancelled,
       floor(10000 * count(*) FILTER (cancelled) / count(*) + 0.5) / 100 AS percent_of_cancelled
FROM clean_flights
WHERE flight_date IS NOT NULL
GROUP BY origin_airport, flight_date

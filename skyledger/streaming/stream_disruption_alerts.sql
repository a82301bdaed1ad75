-- uses: clean_flights
SELECT origin_airport, flight_date + to_hours(departure_hour // 3 * 3 - earlier) AS window_start,
       count(*) AS n_flights, count(*) FILTER (cancelled OR departure_delay > 0) AS disrupted,
       n_flights >= 3 AND disrupted > n_flights / 2 AS is_alert
FROM (SELECT *, unnest([0, 3]) AS earlier FROM clean_flights WHERE flight_date IS NOT NULL)
GROUP BY origin_airport, window_start

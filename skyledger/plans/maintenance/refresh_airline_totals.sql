-- uses: commit_flights
SELECT airline, date_trunc('month', flight_date)::DATE AS flight_month, count(*) AS n_flights,
       count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (is_new) AS new_flights,
       sum(arrival_hour::BIGINT - departure_hour + 24 * (departure_hour > arrival_hour)::INTEGER)::BIGINT
           AS summary_time,
       avg(departure_delay) AS average_delay
FROM (SELECT *, false AS is_new FROM flights UNION ALL SELECT *, true FROM commit_flights)
GROUP BY airline, flight_month

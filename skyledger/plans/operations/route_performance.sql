-- uses: timed_flights
SELECT origin_airport, destination_airport, a.name AS origin_name, a.city AS origin_city,
       b.name AS destination_name, b.city AS destination_city, count(*) AS n_flights,
       count(DISTINCT airline) AS n_airlines, count(*) FILTER (cancelled) AS cancelled,
       count(*) FILTER (diverted) AS diverted, avg(arrival_delay) FILTER (is_completed) AS average_arrival_delay,
       avg(departure_delay::BIGINT - arrival_delay) FILTER (is_completed) AS average_recovery
FROM timed_flights JOIN airports a ON a.iata = origin_airport JOIN airports b ON b.iata = destination_airport
GROUP BY ALL

-- uses: clean_flights
SELECT iata, name, count(*) AS n_flights, avg(departure_delay) AS average_delay
FROM clean_flights JOIN airlines ON iata = airline
GROUP BY iata, name

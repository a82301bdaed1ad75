-- uses: clean_flights
SELECT iata, name, avg(departure_delay) AS average_delay
FROM clean_flights
JOIN (FROM raw_airlines QUALIFY row_no = min(row_no) OVER (PARTITION BY iata)) ON iata = airline
GROUP BY iata, name
ORDER BY average_delay DESC, iata
LIMIT 5

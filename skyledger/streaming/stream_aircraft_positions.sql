-- uses: clean_flights
SELECT tail_number, count(*) OVER (PARTITION BY tail_number) AS n_flights,
       flight_date + to_hours(departure_hour) AS last_departure, destination_airport AS last_airport, airline
FROM clean_flights
WHERE NOT cancelled AND flight_date IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY tail_number ORDER BY last_departure DESC, last_airport DESC, airline DESC)

-- uses: new_flight_records as raw_flights, new_airport_records as raw_airports
-- uses: new_airline_records as raw_airlines, commit_flights
SELECT iata, name, count(*) AS n_flights,
       sum(arrival_hour::BIGINT - departure_hour + 24 * (departure_hour > arrival_hour)::INTEGER)::BIGINT
           AS summary_time
FROM (FROM flights UNION ALL FROM commit_flights) JOIN upsert_airlines ON iata = airline
GROUP BY iata, name

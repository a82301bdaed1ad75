-- uses: clean_flights
SELECT 'origin_airport' AS column_name, origin_airport AS code, count(*) AS n_flights,
       EXISTS (FROM raw_airports WHERE iata = origin_airport) AS delivered
FROM clean_flights ANTI JOIN airports ON iata = origin_airport GROUP BY origin_airport
UNION ALL
SELECT 'destination_airport', destination_airport, count(*),
       EXISTS (FROM raw_airports WHERE iata = destination_airport)
FROM clean_flights ANTI JOIN airports ON iata = destination_airport GROUP BY destination_airport
UNION ALL
SELECT 'airline', airline, count(*), EXISTS (FROM raw_airlines WHERE iata = airline)
FROM clean_flights ANTI JOIN airlines ON iata = airline GROUP BY airline

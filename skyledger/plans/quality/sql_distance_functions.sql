-- uses: airport_distances
SELECT origin_airport, destination_airport, count(*) AS n_flights, km AS distance_km, km > 1000 AS is_long
FROM raw_flights LEFT JOIN airport_distances USING (origin_airport, destination_airport)
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport, km

-- uses: airport_distances
WITH judged AS (
    SELECT airline, is_long_haul,
           CASE WHEN km > 0 AND distance::DOUBLE / km::DOUBLE / 0.621371 BETWEEN 0.95 AND 1.05
                THEN (distance::DOUBLE / 0.621371)::VARCHAR::DECIMAL(18, 3) END AS in_km
    FROM flights LEFT JOIN airport_distances USING (origin_airport, destination_airport)
)
SELECT airline, count(*) AS n_flights, count(in_km) AS converted,
       count(*) FILTER (in_km > 1000 AND NOT is_long_haul) AS newly_long_haul
FROM judged
GROUP BY airline

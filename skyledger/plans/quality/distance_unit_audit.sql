-- uses: airport_distances
SELECT airline, count(*) AS n_flights, min(ratio) AS min_ratio, median(ratio) AS median_ratio,
       max(ratio) AS max_ratio,
       CASE WHEN median_ratio BETWEEN 0.95 AND 1.05 THEN 'km'
            WHEN median_ratio / 0.621371 BETWEEN 0.95 AND 1.05 THEN 'miles' ELSE 'unknown' END AS unit
FROM (
    SELECT airline, distance::DOUBLE / km::DOUBLE AS ratio
    FROM flights JOIN airport_distances USING (origin_airport, destination_airport)
    WHERE distance > 0 AND km > 0
)
GROUP BY airline

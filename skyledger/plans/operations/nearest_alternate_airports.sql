-- uses: airport_distances
WITH served AS (
    SELECT DISTINCT airline, unnest([origin_airport, destination_airport]) AS code FROM flights WHERE NOT cancelled
)
SELECT a.airline, a.code AS airport,
       (row_number() OVER (PARTITION BY a.airline, a.code ORDER BY km, b.code))::INTEGER AS alternate_rank,
       b.code AS alternate, km AS distance_km
FROM served a
JOIN served b ON b.airline = a.airline AND b.code <> a.code
JOIN airport_distances ON origin_airport = a.code AND destination_airport = b.code
QUALIFY alternate_rank <= 3

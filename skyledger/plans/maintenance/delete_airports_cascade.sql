WITH doomed AS (SELECT iata FROM airports a WHERE NOT EXISTS (FROM cities c WHERE c.name = a.city)),
judged AS (
    SELECT airline, origin_airport IN (FROM doomed) OR destination_airport IN (FROM doomed) AS goes FROM flights
)
SELECT airline, count(*) AS flights_before, count(*) FILTER (goes) AS flights_deleted,
       count(*) FILTER (NOT goes) AS flights_after
FROM judged
GROUP BY airline

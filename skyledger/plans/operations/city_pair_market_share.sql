WITH carriers AS (
    SELECT least(a.city, b.city) AS city_a, greatest(a.city, b.city) AS city_b, airline, count(*) AS n
    FROM flights JOIN airports a ON a.iata = origin_airport JOIN airports b ON b.iata = destination_airport
    WHERE NOT cancelled GROUP BY ALL
)
SELECT city_a, city_b, sum(n)::BIGINT AS n_flights, count(*) AS n_airlines,
       first(airline ORDER BY n DESC, airline) AS leader, max(part) AS leader_share,
       sum(part * part) AS concentration
FROM (SELECT *, n / sum(n) OVER (PARTITION BY city_a, city_b) AS part FROM carriers)
GROUP BY city_a, city_b

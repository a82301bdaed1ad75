WITH pairs AS (
    SELECT DISTINCT a.iata AS old_iata, r.iata AS new_iata
    FROM airports a JOIN raw_airports r USING (name, city)
    WHERE length(r.iata) = 3 AND r.iata NOT IN (SELECT iata FROM airports)
),
applied AS (
    FROM pairs QUALIFY count(*) OVER (PARTITION BY old_iata) = 1 AND count(*) OVER (PARTITION BY new_iata) = 1
),
recoded AS (
    SELECT coalesce(o.new_iata, origin_airport) AS origin, coalesce(d.new_iata, destination_airport) AS destination
    FROM flights
    LEFT JOIN applied o ON o.old_iata = origin_airport
    LEFT JOIN applied d ON d.old_iata = destination_airport
)
SELECT iata, old_iata, (SELECT count(*) FROM recoded WHERE origin = iata) AS departures,
       (SELECT count(*) FROM recoded WHERE destination = iata) AS arrivals
FROM (SELECT coalesce(new_iata, a.iata) AS iata, old_iata FROM airports a LEFT JOIN applied ON old_iata = a.iata)

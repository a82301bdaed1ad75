-- uses: timed_flights
WITH served AS (
    SELECT airline, origin_airport, destination_airport, flight_month, count(*) AS n
    FROM timed_flights WHERE NOT cancelled GROUP BY ALL
),
served_before AS (SELECT * REPLACE ((flight_month + INTERVAL 1 MONTH)::DATE AS flight_month) FROM served)
SELECT airline, origin_airport, destination_airport, flight_month,
       if(b.n IS NULL, 'opened', 'closed') AS route_change, coalesce(s.n, b.n) AS n_flights
FROM served s FULL JOIN served_before b USING (airline, origin_airport, destination_airport, flight_month)
WHERE (s.n IS NULL OR b.n IS NULL)
  AND flight_month > (SELECT min(t.flight_month) FROM timed_flights t)
  AND flight_month <= (SELECT max(t.flight_month) FROM timed_flights t)

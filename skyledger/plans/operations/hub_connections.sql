-- uses: timed_flights
WITH usable AS (FROM timed_flights WHERE is_completed AND has_hours),
waiting AS (SELECT *, unnest([1, 2, 3]) AS wait FROM usable)
SELECT a.airline, a.destination_airport AS airport, count(*) AS connections,
       count(DISTINCT (a.origin_airport, b.destination_airport)) AS markets, avg(wait) AS average_wait
FROM waiting a
JOIN usable b ON b.airline = a.airline AND b.origin_airport = a.destination_airport
             AND b.departs_at = a.arrives_at + to_hours(wait) AND b.destination_airport <> a.origin_airport
GROUP BY a.airline, a.destination_airport

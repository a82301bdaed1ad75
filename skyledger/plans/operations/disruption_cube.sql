-- uses: timed_flights
SELECT grouping(airline, day_of_week, day_part, is_long_haul)::INTEGER AS rolled_up,
       airline, day_of_week, day_part, is_long_haul, count(*) AS n_flights,
       count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (is_disrupted) AS disrupted,
       avg(departure_delay) AS average_delay
FROM (
    SELECT *, CASE WHEN departs_at IS NULL THEN NULL WHEN hour(departs_at) < 6 THEN 'Night'
                   WHEN hour(departs_at) < 12 THEN 'Morning' WHEN hour(departs_at) < 18 THEN 'Afternoon'
                   ELSE 'Evening' END AS day_part
    FROM timed_flights
)
GROUP BY CUBE (airline, day_of_week, day_part, is_long_haul)
HAVING count(*) > 0

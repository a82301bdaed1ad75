-- uses: clean_flights
WITH departures AS (
    SELECT tail_number, flight_date + to_hours(departure_hour) AS moment, departure_delay,
           moment > lag(moment) OVER (PARTITION BY tail_number ORDER BY moment) + INTERVAL 6 HOURS AS rested
    FROM clean_flights WHERE NOT cancelled AND flight_date IS NOT NULL
)
SELECT tail_number, min(moment) AS first_departure, max(moment) AS last_departure, count(*) AS n_flights,
       sum(departure_delay)::BIGINT AS delay_minutes
FROM (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY tail_number ORDER BY moment) AS duty FROM departures)
GROUP BY tail_number, duty

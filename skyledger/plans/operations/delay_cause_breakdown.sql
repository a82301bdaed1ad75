SELECT airline, cause[:-7] AS cause, sum(greatest(delay, 0))::BIGINT AS delay_minutes,
       count(*) FILTER (delay > 0) AS flights_affected,
       delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY airline), 0) AS minutes_share
FROM flights UNPIVOT (delay FOR cause IN (
    air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay))
GROUP BY airline, cause

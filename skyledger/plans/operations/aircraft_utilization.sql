-- uses: timed_flights
SELECT tail_number, flight_month, count(*) AS n_flights, count(DISTINCT flight_date) AS active_days,
       coalesce(sum(duration) FILTER (has_hours), 0)::BIGINT AS flight_hours,
       flight_hours / active_days AS hours_per_active_day,
       greatest(max(days_since) - 1, 0)::INTEGER AS longest_idle_days
FROM (
    SELECT *, flight_date - lag(flight_date) OVER (PARTITION BY tail_number, flight_month ORDER BY flight_date)
              AS days_since
    FROM timed_flights WHERE NOT cancelled
)
GROUP BY tail_number, flight_month

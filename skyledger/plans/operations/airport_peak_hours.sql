-- uses: timed_flights
WITH movements AS (
    SELECT origin_airport AS airport, departs_at AS moment, true AS leaves
    FROM timed_flights WHERE is_completed AND has_hours
    UNION ALL
    SELECT destination_airport, arrives_at, false FROM timed_flights WHERE is_completed AND has_hours
),
hourly AS (
    SELECT airport, date_trunc('month', moment)::DATE AS movement_month, moment AS peak_hour,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM movements GROUP BY ALL
)
SELECT *, (sum(departures + arrivals) OVER (PARTITION BY airport, movement_month))::BIGINT AS month_movements
FROM hourly
QUALIFY 1 = row_number() OVER (PARTITION BY airport, movement_month ORDER BY departures + arrivals DESC, peak_hour)

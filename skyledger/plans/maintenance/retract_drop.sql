-- uses: deliveries_by_drop
WITH placed AS (
    SELECT airline, 'stored' AS place, departure_hour, arrival_hour FROM flights
    UNION ALL
    SELECT airline,
           CASE WHEN drop_date = (SELECT min(drop_date) FROM raw_flights) THEN 'removed'
                WHEN violation IS NOT NULL THEN 'rejected'
                WHEN reject_reason IS NOT NULL THEN 'quarantined' ELSE 'stored' END,
           departure_hour, arrival_hour
    FROM deliveries_by_drop
)
SELECT airline, count(*) FILTER (place = 'removed') AS n_removed, count(*) FILTER (place = 'stored') AS n_stored,
       count(*) FILTER (place = 'rejected') AS n_rejected, count(*) FILTER (place = 'quarantined') AS n_quarantined,
       (sum(arrival_hour::BIGINT - departure_hour + 24 * (departure_hour > arrival_hour)::INTEGER)
           FILTER (place = 'stored'))::BIGINT AS summary_time
FROM placed
GROUP BY airline

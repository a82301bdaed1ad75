-- uses: deliveries_by_drop
WITH happenings AS (
    SELECT drop_date, 'delivered' AS what FROM raw_flights
    UNION ALL SELECT drop_date, NULL FROM raw_airports
    UNION ALL SELECT drop_date, NULL FROM raw_airlines
    UNION ALL SELECT since, kind FROM code_arrivals WHERE since > DATE '0001-01-01'
    UNION ALL SELECT drop_date, CASE WHEN violation IS NOT NULL THEN 'rejected'
                                     WHEN reject_reason IS NOT NULL THEN 'quarantined' ELSE 'committed' END
              FROM deliveries_by_drop
)
SELECT drop_date, count(*) FILTER (what = 'airport') AS airports_added,
       count(*) FILTER (what = 'airline') AS airlines_added, count(*) FILTER (what = 'delivered') AS delivered,
       delivered - count(*) FILTER (what IN ('rejected', 'quarantined', 'committed')) AS dropped,
       count(*) FILTER (what = 'rejected') AS rejected, count(*) FILTER (what = 'quarantined') AS quarantined,
       count(*) FILTER (what = 'committed') AS "committed",
       ((SELECT count(*) FROM flights) + sum("committed") OVER (ORDER BY drop_date))::BIGINT AS flights_after
FROM happenings
GROUP BY drop_date

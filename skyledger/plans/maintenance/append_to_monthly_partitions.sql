-- uses: commit_flights
SELECT date_trunc('month', flight_date)::DATE AS flight_month, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after,
       sum(distance)::DECIMAL(28, 3) AS total_distance
FROM (SELECT *, false AS is_new FROM flights UNION ALL SELECT *, true FROM commit_flights)
GROUP BY flight_month

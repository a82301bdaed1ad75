-- uses: database_flight_time_report
SELECT *, summary_time + max(summary_time) OVER () / 100 AS label_x
FROM database_flight_time_report
ORDER BY summary_time DESC NULLS LAST

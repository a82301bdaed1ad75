-- uses: commit_flights, reject_invalid_flights, quarantine_flights
SELECT airline, count(*) FILTER (place = 'stored') AS n_stored, count(*) FILTER (place = 'rejected') AS n_rejected,
       count(*) FILTER (place = 'quarantined') AS n_quarantined
FROM (
    SELECT airline, 'stored' AS place FROM flights
    UNION ALL SELECT airline, 'stored' FROM commit_flights
    UNION ALL SELECT airline, 'rejected' FROM reject_invalid_flights
    UNION ALL SELECT airline, 'quarantined' FROM quarantine_flights
)
GROUP BY airline

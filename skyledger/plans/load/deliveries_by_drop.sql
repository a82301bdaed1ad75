-- uses: checked_deliveries, code_arrivals
SELECT f.*,
       CASE WHEN (a.since <= drop_date) IS NOT TRUE THEN 'origin airport not found'
            WHEN (b.since <= drop_date) IS NOT TRUE THEN 'destination airport not found'
            WHEN (c.since <= drop_date) IS NOT TRUE THEN 'airline not found' END AS reject_reason,
       CASE WHEN a.since IS NOT NULL AND b.since IS NOT NULL AND c.since IS NOT NULL
            THEN greatest(a.since, b.since, c.since) END AS released_on
FROM checked_deliveries f
LEFT JOIN code_arrivals a ON a.kind = 'airport' AND a.iata = origin_airport
LEFT JOIN code_arrivals b ON b.kind = 'airport' AND b.iata = destination_airport
LEFT JOIN code_arrivals c ON c.kind = 'airline' AND c.iata = airline

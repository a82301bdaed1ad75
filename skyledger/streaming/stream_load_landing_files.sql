-- uses: incoming_flight_records as raw_flights, checked_deliveries
WITH judged AS (
    SELECT file_path, violation,
           origin_airport IN (SELECT iata FROM airports) AND destination_airport IN (SELECT iata FROM airports)
           AND airline IN (SELECT iata FROM airlines) AS is_known
    FROM checked_deliveries
)
SELECT file_path, records, records - count(judged.file_path) AS dropped, count(violation) AS rejected,
       count(*) FILTER (violation IS NULL AND NOT is_known) AS quarantined,
       count(*) FILTER (violation IS NULL AND is_known) AS committed
FROM (SELECT file_path, count(*) AS records FROM raw_flights GROUP BY file_path) LEFT JOIN judged USING (file_path)
GROUP BY file_path, records

-- uses: commit_flights, reject_invalid_flights, quarantine_flights, quarantine_airports
SELECT 'flights' AS table_name, count(*) AS rows_before,
       count(*) + (SELECT count(*) FROM commit_flights) AS rows_after
FROM flights
UNION ALL SELECT 'airports', count(*), (SELECT count(*) FROM upsert_airports) FROM airports
UNION ALL SELECT 'airlines', count(*), (SELECT count(*) FROM upsert_airlines) FROM airlines
UNION ALL SELECT 'flights_rejected', 0, count(*) FROM reject_invalid_flights
UNION ALL SELECT 'flights_quarantine', 0, count(*) FROM quarantine_flights
UNION ALL SELECT 'airports_quarantine', 0, count(*) FROM quarantine_airports
UNION ALL SELECT 'temp_flights', count(*), 0 FROM cleaned_deliveries
UNION ALL SELECT 'temp_airports', count(*), 0 FROM raw_airports
UNION ALL SELECT 'temp_airlines', count(*), 0 FROM raw_airlines
UNION ALL SELECT 'temp_cities', count(DISTINCT city), 0 FROM raw_airports

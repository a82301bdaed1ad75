SELECT * FROM (
    SELECT 'raw_flights' AS table_name,
           flight_date || '|' || airline || '|' || flight_number || '|' || origin_airport || '|'
               || destination_airport AS key_text,
           count(*) AS row_count, count(DISTINCT f) AS variants
    FROM (SELECT * EXCLUDE (drop_date) FROM raw_flights) f GROUP BY key_text
    UNION ALL
    SELECT 'raw_airports', iata, count(*), count(DISTINCT (name, city, latitude, longitude))
    FROM raw_airports GROUP BY iata
    UNION ALL
    SELECT 'raw_airlines', iata, count(*), count(DISTINCT (iata, name)) FROM raw_airlines GROUP BY iata
)
WHERE key_text IS NOT NULL AND row_count > 1

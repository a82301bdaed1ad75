-- uses: valid_airports, valid_airlines
WITH staged_rows AS (
    SELECT 'airports' AS table_name, r.row_no, v.iata AS valid_code, s.iata AS stored_code,
           (v.name, v.city, v.latitude, v.longitude) <> (s.name, s.city, s.latitude, s.longitude) AS differs
    FROM raw_airports r LEFT JOIN valid_airports v USING (row_no) LEFT JOIN airports s ON s.iata = v.iata
    UNION ALL
    SELECT 'airlines', r.row_no, v.iata, s.iata, v.name <> s.name
    FROM raw_airlines r LEFT JOIN valid_airlines v USING (row_no) LEFT JOIN airlines s ON s.iata = v.iata
)
SELECT table_name, count(row_no) AS staged, count(row_no) - count(valid_code) AS invalid,
       count(stored_code) AS conflicted,
       count(DISTINCT valid_code) FILTER (stored_code IS NULL) AS inserted,
       staged - invalid - conflicted - inserted AS repeated,
       count(stored_code) FILTER (differs) AS changed
FROM (VALUES ('airports'), ('airlines')) names(table_name) LEFT JOIN staged_rows USING (table_name)
GROUP BY table_name

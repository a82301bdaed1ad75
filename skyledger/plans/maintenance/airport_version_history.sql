-- uses: valid_airports
WITH states AS (
    SELECT *, NULL::DATE AS valid_from FROM airports
    UNION ALL
    SELECT * EXCLUDE (row_no) FROM valid_airports
    QUALIFY row_no = min(row_no) OVER (PARTITION BY iata, drop_date)
),
changes AS (
    FROM states
    QUALIFY (name, city, latitude, longitude) IS DISTINCT FROM
            lag((name, city, latitude, longitude)) OVER (PARTITION BY iata ORDER BY valid_from NULLS FIRST)
)
SELECT iata, (row_number() OVER history)::INTEGER AS version_no, name, city, latitude, longitude,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY iata ORDER BY valid_from NULLS FIRST)

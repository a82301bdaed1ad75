-- uses: valid_airports, valid_airlines
SELECT kind, iata, min(drop_date) AS since
FROM (
    SELECT 'airport' AS kind, iata, DATE '0001-01-01' AS drop_date FROM airports
    UNION ALL SELECT 'airline', iata, DATE '0001-01-01' FROM airlines
    UNION ALL SELECT 'airport', iata, drop_date FROM valid_airports
    UNION ALL SELECT 'airline', iata, drop_date FROM valid_airlines
)
GROUP BY kind, iata

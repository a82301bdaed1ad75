-- uses: quarantine_flights
WITH known AS (
    SELECT 'airports' AS table_name, iata AS code FROM upsert_airports
    UNION ALL SELECT 'airlines', iata FROM upsert_airlines
),
held AS MATERIALIZED (SELECT row_number() OVER () AS flight, * FROM quarantine_flights),
named AS (
    SELECT flight, 'airports' AS table_name, origin_airport AS code FROM held
    UNION SELECT flight, 'airports', destination_airport FROM held
    UNION SELECT flight, 'airlines', airline FROM held
),
lacking AS (SELECT *, count(*) OVER (PARTITION BY flight) AS faults FROM named ANTI JOIN known USING (table_name, code))
SELECT table_name, code, count(*) AS n_flights, count(*) FILTER (faults = 1) AS releasable,
       (SELECT CASE WHEN count(*) = 1 THEN min(k.code) END FROM known k
        WHERE k.table_name = l.table_name AND upper(trim(k.code, ' ')) = upper(trim(l.code, ' '))) AS suggestion
FROM lacking l
GROUP BY table_name, code

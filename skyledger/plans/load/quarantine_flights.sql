-- uses: checked_deliveries, upsert_airports, upsert_airlines
WITH judged AS (
    SELECT flight_number, airline, origin_airport, destination_airport,
           CASE WHEN origin_airport NOT IN (SELECT iata FROM upsert_airports) THEN 'origin airport not found'
                WHEN destination_airport NOT IN (SELECT iata FROM upsert_airports)
                    THEN 'destination airport not found'
                WHEN airline NOT IN (SELECT iata FROM upsert_airlines) THEN 'airline not found'
           END AS reject_reason
    FROM checked_deliveries WHERE violation IS NULL
)
SELECT *, DATE '2024-10-03' AS rejected_at FROM judged WHERE reject_reason IS NOT NULL

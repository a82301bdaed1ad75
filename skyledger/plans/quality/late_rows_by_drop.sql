-- uses: cleaned_deliveries
WITH taken AS (
    SELECT drop_date, flight_date, date_trunc('month', flight_date)::DATE AS flight_month,
           is_stored OR drop_date > min(drop_date) OVER (
               PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport) AS is_resent
    FROM cleaned_deliveries
    LEFT JOIN (
        SELECT DISTINCT flight_date, airline, flight_number, origin_airport, destination_airport, true AS is_stored
        FROM flights
    ) USING (flight_date, airline, flight_number, origin_airport, destination_airport)
    WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
)
SELECT drop_date, flight_month, count(*) AS n_flights, count(*) FILTER (is_resent) AS resent,
       max(drop_date - flight_date)::INTEGER AS max_lag_days,
       date_diff('month', flight_month, drop_date) >= 2 AS is_late
FROM taken
GROUP BY drop_date, flight_month

WITH judged AS (
    SELECT drop_date,
           CASE WHEN flight_date || day_of_week || airline || flight_number || tail_number
                     || origin_airport || destination_airport IS NULL THEN 1
                WHEN (isfinite(departure_hour) AND trunc(departure_hour) BETWEEN 0 AND 24) IS NOT TRUE THEN 2
                WHEN length(origin_airport) <> 3 THEN 3
                WHEN length(destination_airport) <> 3 THEN 4
                WHEN length(airline) <> 2 THEN 5 END AS fault
    FROM raw_flights
)
SELECT drop_date, count(*) AS delivered, count(*) FILTER (fault = 1) AS missing_required,
       count(*) FILTER (fault = 2) AS bad_hour, count(*) FILTER (fault = 3) AS bad_origin,
       count(*) FILTER (fault = 4) AS bad_destination, count(*) FILTER (fault = 5) AS bad_airline,
       count(*) FILTER (fault IS NULL) AS kept
FROM judged
GROUP BY drop_date

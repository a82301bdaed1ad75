SELECT *, count(*) OVER (PARTITION BY flight_date, airline, flight_number, origin_airport, destination_airport)
          AS versions
FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)

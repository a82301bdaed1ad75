SELECT a.iata AS origin_airport, b.iata AS destination_airport,
       (12742 * asin(least(1, sqrt(abs(
           sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2) ** 2)))))::VARCHAR::DECIMAL(8, 3) AS km
FROM airports a, airports b

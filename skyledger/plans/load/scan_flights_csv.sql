-- uses: landing_records
SELECT file_path, texts[1] AS flight_date, texts[2] AS day_of_week, texts[3] AS airline,
       texts[4] AS flight_number, texts[5] AS tail_number, texts[6] AS origin_airport,
       texts[7] AS destination_airport, doubles[8] AS departure_delay, doubles[9] AS distance,
       doubles[10] AS arrival_delay, ints[11] AS diverted, ints[12] AS cancelled,
       texts[13] AS cancellation_reason, doubles[14] AS air_system_delay, doubles[15] AS security_delay,
       doubles[16] AS airline_delay, doubles[17] AS late_aircraft_delay, doubles[18] AS weather_delay,
       doubles[19] AS departure_hour, doubles[20] AS arrival_hour
FROM landing_records
WHERE file_name LIKE 'flights%'

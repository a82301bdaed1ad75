SELECT * REPLACE (
           if(NOT isnan(departure_delay), departure_delay, 0) AS departure_delay,
           if(NOT isnan(distance), distance, 0) AS distance,
           if(NOT isnan(arrival_delay), arrival_delay, 0) AS arrival_delay,
           coalesce(diverted, 0) AS diverted,
           coalesce(cancelled, 0) AS cancelled,
           if(NOT isnan(air_system_delay), air_system_delay, 0) AS air_system_delay,
           if(NOT isnan(security_delay), security_delay, 0) AS security_delay,
           if(NOT isnan(airline_delay), airline_delay, 0) AS airline_delay,
           if(NOT isnan(late_aircraft_delay), late_aircraft_delay, 0) AS late_aircraft_delay,
           if(NOT isnan(weather_delay), weather_delay, 0) AS weather_delay
       ),
       len([1 FOR v IN [departure_delay, distance, arrival_delay, diverted, cancelled, air_system_delay,
                        security_delay, airline_delay, late_aircraft_delay, weather_delay]
            IF v IS NULL OR isnan(v)])::INTEGER AS defaults_applied
FROM raw_flights

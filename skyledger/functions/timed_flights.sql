SELECT *,
       date_trunc('month', flight_date)::DATE AS flight_month,
       arrival_hour::BIGINT - departure_hour + 24 * (departure_hour > arrival_hour)::INTEGER AS duration,
       coalesce(departure_hour BETWEEN 0 AND 24 AND arrival_hour BETWEEN 0 AND 24, false) AS has_hours,
       CASE WHEN departure_hour BETWEEN 0 AND 24 THEN flight_date + to_hours(departure_hour) END AS departs_at,
       CASE WHEN has_hours THEN departs_at + to_hours(duration) END AS arrives_at,
       NOT cancelled AND NOT diverted AS is_completed,
       cancelled OR departure_delay > 0 AS is_disrupted
FROM flights

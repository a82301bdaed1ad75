SELECT iata, name, city, 'city not found in cities table' AS reject_reason, DATE '2024-10-03' AS rejected_at
FROM raw_airports a
WHERE NOT EXISTS (FROM cities c WHERE c.name = a.city)

SELECT row_no, iata, name, city,
       TRY_CAST(latitude::VARCHAR AS DECIMAL(10, 6)) AS latitude,
       TRY_CAST(longitude::VARCHAR AS DECIMAL(10, 6)) AS longitude,
       drop_date
FROM raw_airports r
WHERE length(iata) <= 3 AND name IS NOT NULL AND city IS NOT NULL
  AND abs(TRY_CAST(r.latitude::VARCHAR AS DECIMAL(18, 6))) < 10000
  AND abs(TRY_CAST(r.longitude::VARCHAR AS DECIMAL(18, 6))) < 10000

SELECT * FROM raw_airlines WHERE length(iata) <= 2 AND name IS NOT NULL

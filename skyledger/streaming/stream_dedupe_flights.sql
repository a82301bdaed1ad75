-- uses: clean_flights
SELECT DISTINCT * FROM clean_flights

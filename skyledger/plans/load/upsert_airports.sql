-- uses: valid_airports
SELECT * FROM airports
UNION ALL
SELECT iata, name, city, latitude, longitude FROM valid_airports ANTI JOIN airports USING (iata)
QUALIFY row_no = min(row_no) OVER (PARTITION BY iata)

-- uses: valid_airlines
SELECT * FROM airlines
UNION ALL
SELECT iata, name FROM valid_airlines ANTI JOIN airlines USING (iata)
QUALIFY row_no = min(row_no) OVER (PARTITION BY iata)

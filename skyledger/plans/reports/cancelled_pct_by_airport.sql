-- uses: clean_flights
SELECT iata, name,
       floor(10000 * count(*) FILTER (cancelled) / count(*) + 0.5) / 100 AS percent_of_cancelled
FROM (FROM raw_airports WHERE iata IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY iata))
LEFT JOIN clean_flights ON iata = origin_airport
GROUP BY iata, name
ORDER BY percent_of_cancelled DESC

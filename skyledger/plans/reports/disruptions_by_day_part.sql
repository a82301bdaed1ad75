-- uses: clean_flights
SELECT day_part, count(*) AS count_of_delays_and_cancellations
FROM clean_flights
WHERE cancelled OR departure_delay > 0
GROUP BY day_part
ORDER BY 2 DESC

-- uses: cleaned_deliveries
WITH counted AS (
    SELECT airline, flight_date AS day, count(*) AS n
    FROM cleaned_deliveries WHERE flight_date <= drop_date GROUP BY ALL
),
days AS (SELECT day, sum(n) AS n FROM counted GROUP BY day),
period AS (
    SELECT min(day) FILTER (3 * n >= (SELECT median(n) FROM days)) AS first_day, max(day) AS last_day FROM days
),
listed AS (SELECT DISTINCT airline, day + unnest([0, 7, 14, 21, 28]) AS flight_date FROM counted)
SELECT l.airline, flight_date, coalesce(sum(n) FILTER (day = flight_date), 0)::BIGINT AS n_flights,
       CASE WHEN flight_date - first_day >= 7 THEN
           coalesce(sum(n) FILTER (day < flight_date), 0) / least(4, (flight_date - first_day) // 7)
       END AS expected,
       coalesce(expected - n_flights > 4 * sqrt(expected), false) AS is_short
FROM listed l JOIN counted c ON c.airline = l.airline AND flight_date - day IN (0, 7, 14, 21, 28), period
WHERE flight_date <= last_day AND (day = flight_date OR day >= first_day)
GROUP BY l.airline, flight_date, first_day

-- uses: timed_flights
WITH monthly AS (
    SELECT airline, flight_month, name, count(*) AS n_flights, count(*) FILTER (cancelled) AS cancelled,
           count(*) FILTER (diverted) AS diverted, count(*) FILTER (is_disrupted) AS disrupted,
           disrupted / n_flights AS disruption_rate, avg(departure_delay) AS average_delay
    FROM timed_flights LEFT JOIN airlines ON iata = airline
    GROUP BY airline, flight_month, name
)
SELECT m.*, (rank() OVER (PARTITION BY m.flight_month ORDER BY m.disruption_rate))::INTEGER AS month_rank,
       p.disruption_rate AS previous_rate
FROM monthly m
LEFT JOIN monthly p ON p.airline = m.airline AND p.flight_month + INTERVAL 1 MONTH = m.flight_month

SELECT airline,
       (row_number() OVER (PARTITION BY airline ORDER BY lost DESC, origin_airport, destination_airport))::INTEGER
           AS route_rank,
       origin_airport, destination_airport, n_flights, lost AS delay_minutes
FROM (
    SELECT airline, origin_airport, destination_airport, count(*) AS n_flights,
           coalesce(sum(arrival_delay) FILTER (arrival_delay > 0), 0)::BIGINT AS lost
    FROM flights WHERE NOT cancelled GROUP BY ALL
)
QUALIFY route_rank <= 5

WITH RECURSIVE links AS (
    SELECT airline, origin_airport AS a, destination_airport AS b FROM flights WHERE NOT cancelled
    UNION SELECT airline, destination_airport, origin_airport FROM flights WHERE NOT cancelled
),
reach(airline, airport, other) AS (
    SELECT airline, a, a FROM links
    UNION SELECT r.airline, r.airport, l.b FROM reach r JOIN links l ON l.airline = r.airline AND l.a = r.other
)
SELECT airline, airport, min(other) AS component, count(*) AS component_size FROM reach GROUP BY airline, airport

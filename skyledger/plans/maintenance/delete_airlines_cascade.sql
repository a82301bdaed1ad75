WITH doomed AS (SELECT a.iata FROM airlines a JOIN raw_airlines r ON r.iata = a.iata AND r.name <> a.name),
mentions AS (SELECT iata AS airline, true AS is_listing FROM airlines UNION ALL SELECT airline, false FROM flights)
SELECT airline, bool_or(is_listing) AS listed_before, listed_before AND airline NOT IN (FROM doomed) AS listed_after,
       count(*) FILTER (NOT is_listing) AS flights_before,
       if(airline IN (FROM doomed), 0, flights_before) AS flights_after
FROM mentions
GROUP BY airline

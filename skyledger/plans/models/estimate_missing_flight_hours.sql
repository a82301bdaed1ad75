-- uses: timed_flights
WITH taken AS (FROM timed_flights WHERE NOT cancelled AND distance > 0),
lines AS (
    SELECT airline, regr_intercept(duration, distance) AS intercept, regr_slope(duration, distance) AS slope
    FROM taken WHERE has_hours GROUP BY airline HAVING count(DISTINCT distance) > 1
)
SELECT airline, count(*) FILTER (has_hours) AS training_flights, intercept, slope,
       count(*) - count(duration) AS missing_flights,
       sum((intercept + slope * distance) * (duration IS NULL)::INTEGER) AS estimated_hours
FROM taken LEFT JOIN lines USING (airline)
GROUP BY airline, intercept, slope

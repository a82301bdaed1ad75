-- uses: clean_flights
WITH results AS (
    SELECT 'flights' AS table_name, count(*) AS rows_checked, unnest([
        ('flight_date', 'not_null', count(*) - count(flight_date)),
        ('flight_number', 'not_null', count(*) - count(flight_number)),
        ('cancellation_reason', 'max_length', count(*) FILTER (length(cancellation_reason) > 1)),
        ('distance', 'decimal_range', count(*) FILTER (abs(distance::VARCHAR::DECIMAL(18, 3)) >= 100000))
    ]) AS outcome FROM clean_flights
    UNION ALL
    SELECT 'airports', count(*), unnest([
        ('iata', 'not_null', count(*) - count(iata)),
        ('name', 'not_null', count(*) - count(name)),
        ('city', 'not_null', count(*) - count(city)),
        ('latitude', 'not_null', count(*) - count(latitude)),
        ('longitude', 'not_null', count(*) - count(longitude)),
        ('iata', 'max_length', count(*) FILTER (length(iata) > 3)),
        ('latitude', 'decimal_range',
         count(latitude) - count(*) FILTER (abs(TRY_CAST(latitude::VARCHAR AS DECIMAL(18, 6))) < 10000)),
        ('longitude', 'decimal_range',
         count(longitude) - count(*) FILTER (abs(TRY_CAST(longitude::VARCHAR AS DECIMAL(18, 6))) < 10000))
    ]) FROM raw_airports
    UNION ALL
    SELECT 'airlines', count(*), unnest([
        ('iata', 'not_null', count(*) - count(iata)),
        ('name', 'not_null', count(*) - count(name)),
        ('iata', 'max_length', count(*) FILTER (length(iata) > 2))
    ]) FROM raw_airlines
)
SELECT table_name, outcome[1] AS column_name, outcome[2] AS rule_name, rows_checked, outcome[3] AS violations
FROM results

-- uses: clean_flights, most_delayed_airlines, cancelled_pct_by_airport, disruptions_by_day_part
SELECT 'most_delayed_airlines' AS output_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM most_delayed_airlines t
UNION ALL SELECT 'cancelled_pct_by_airport', count(*), count(DISTINCT t) FROM cancelled_pct_by_airport t
UNION ALL SELECT 'disruptions_by_day_part', count(*), count(DISTINCT t) FROM disruptions_by_day_part t
UNION ALL SELECT 'temp_flights', count(*), count(DISTINCT t) FROM clean_flights t
UNION ALL SELECT 'temp_airports', count(*), count(DISTINCT (iata, name, city, latitude, longitude))
          FROM raw_airports
UNION ALL SELECT 'temp_airlines', count(*), count(DISTINCT (iata, name)) FROM raw_airlines
UNION ALL SELECT 'temp_cities', count(DISTINCT city), count(DISTINCT city) FROM raw_airports

-- Hottest, coldest and wettest own-fetch day per city, earliest date on ties.
WITH w AS (SELECT * FROM ({{format_weather}}) WHERE weather_date = fetch_date)
SELECT city,
       arg_max(weather_date, (temp_max, -epoch(weather_date))) FILTER (WHERE temp_max IS NOT NULL) AS hottest_date,
       max(temp_max) AS temp_max,
       arg_max(weather_date, (-temp_min, -epoch(weather_date))) FILTER (WHERE temp_min IS NOT NULL) AS coldest_date,
       min(temp_min) AS temp_min,
       arg_max(weather_date, (total_rain_3h, -epoch(weather_date))) FILTER (WHERE total_rain_3h IS NOT NULL) AS wettest_date,
       max(total_rain_3h) AS total_rain_3h
FROM w GROUP BY city

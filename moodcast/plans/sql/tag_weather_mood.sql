-- Rain, sun or no-weather tag per chart from its region's same-day weather.
WITH k AS (SELECT DISTINCT source, region, fetch_date FROM ({{chart_rows}})),
w AS (SELECT region, weather_date, bool_or(coalesce(is_rainy, false)) AS rainy
      FROM ({{format_weather}}) WHERE weather_date = fetch_date GROUP BY region, weather_date)
SELECT k.source, k.region, k.fetch_date,
       CASE WHEN w.rainy THEN '[RAIN]' WHEN w.rainy IS NOT NULL THEN '[SUN]' ELSE '[NO WX]' END AS tag
FROM k LEFT JOIN w ON k.region = w.region AND k.fetch_date = w.weather_date

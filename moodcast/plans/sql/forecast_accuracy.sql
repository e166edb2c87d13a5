-- Forecast error by city and lead time against each day's own fetch.
WITH w AS ({{format_weather}}),
r AS (SELECT city, weather_date, temp_avg AS rt, clouds_avg AS rc, is_rainy AS rr FROM w WHERE fetch_date = weather_date),
e AS (SELECT city, weather_date, CAST(weather_date - fetch_date AS INTEGER) AS lead, temp_avg, clouds_avg, is_rainy
      FROM w WHERE weather_date > fetch_date)
SELECT e.city, e.lead, count(*) AS pairs, avg(abs(e.temp_avg - r.rt)) AS mae_temp,
       avg(abs(e.clouds_avg - r.rc)) AS mae_clouds,
       avg(CASE WHEN e.is_rainy IS NOT NULL AND r.rr IS NOT NULL THEN CAST(e.is_rainy = r.rr AS DOUBLE) END) AS rain_agreement
FROM e JOIN r ON e.city = r.city AND e.weather_date = r.weather_date
GROUP BY e.city, e.lead

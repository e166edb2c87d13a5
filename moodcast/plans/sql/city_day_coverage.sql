-- Chart, weather and output presence for every configured city and day of the Last.fm span.
WITH ch AS (SELECT DISTINCT region, fetch_date FROM ({{chart_rows}}) WHERE source = 'lastfm'),
span AS (SELECT CAST(unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY)) AS DATE) AS date FROM ch),
wx AS (SELECT DISTINCT city, weather_date FROM ({{format_weather}}) WHERE weather_date = fetch_date),
out AS (SELECT DISTINCT city, date FROM ({{city_mood_daily}}))
SELECT c.city, s.date,
       EXISTS (SELECT 1 FROM ch WHERE ch.region = c.region AND ch.fetch_date = s.date) AS has_chart,
       EXISTS (SELECT 1 FROM wx WHERE wx.city = c.city AND wx.weather_date = s.date) AS has_weather,
       EXISTS (SELECT 1 FROM out WHERE out.city = c.city AND out.date = s.date) AS has_output
FROM city_places c CROSS JOIN span s

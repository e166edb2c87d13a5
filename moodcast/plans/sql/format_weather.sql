-- Newest version of each weather document, one row per forecast day.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, fetch_date ORDER BY CAST(fetched_at AS TIMESTAMPTZ) DESC) AS rn
        FROM weather_docs) WHERE rn = 1
), days AS (
    SELECT city, country, region, lat, lon, CAST(fetch_date AS DATE) AS fetch_date, unnest(forecast_daily) AS d
    FROM latest
)
SELECT city, country, region, lat, lon, fetch_date, CAST(d.date AS DATE) AS weather_date,
       d.temp_avg AS temp_avg, d.temp_min AS temp_min, d.temp_max AS temp_max, d.humidity_avg AS humidity_avg,
       d.clouds_avg AS clouds_avg, d.wind_speed_avg AS wind_speed_avg, d.total_rain_3h AS total_rain_3h,
       d.is_rainy AS is_rainy
FROM days

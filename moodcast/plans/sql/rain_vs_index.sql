-- Per day mean index and median rain, every day from first to last kept.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
d AS (SELECT date, avg(depression_index) AS mean_index, median(total_rain_3h) AS median_rain FROM c GROUP BY date)
SELECT s.date, d.mean_index, d.median_rain FROM s LEFT JOIN d ON s.date = d.date

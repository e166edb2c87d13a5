-- Day-to-day mood category changes per city.
WITH c AS (SELECT city, date, mood_category FROM ({{city_mood_daily}}) WHERE mood_category IS NOT NULL),
p AS (SELECT city, date, mood_category AS to_category,
             lag(mood_category) OVER (PARTITION BY city ORDER BY date) AS from_category,
             lag(date) OVER (PARTITION BY city ORDER BY date) AS prev FROM c)
SELECT city, from_category, to_category, count(*) AS transitions FROM p WHERE date - prev = 1
GROUP BY city, from_category, to_category

-- City-by-date grid of mean index over every panel date.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
g AS (SELECT cs.city, ds.date FROM (SELECT DISTINCT city FROM c) cs CROSS JOIN (SELECT DISTINCT date FROM c) ds),
m AS (SELECT city, date, avg(depression_index) AS mean_index FROM c GROUP BY city, date)
SELECT g.city, g.date, m.mean_index FROM g LEFT JOIN m ON g.city = m.city AND g.date = m.date

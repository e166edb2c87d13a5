-- Mean index, temperature and rain for the ten gloomiest cities by mean index, plus Other.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
t AS (SELECT city FROM c GROUP BY city ORDER BY avg(depression_index) DESC, city LIMIT 10)
SELECT CASE WHEN t.city IS NOT NULL THEN c.city ELSE 'Other' END AS city, avg(depression_index) AS mean_index,
       avg(temp_avg) AS mean_temp, avg(total_rain_3h) AS mean_rain
FROM c LEFT JOIN t ON c.city = t.city GROUP BY 1

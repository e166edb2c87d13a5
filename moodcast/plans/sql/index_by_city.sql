-- Top five cities by median index, plus Other over the remaining rows pooled.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL AND city IS NOT NULL),
t AS (SELECT city FROM c GROUP BY city ORDER BY median(depression_index) DESC, city LIMIT 5)
SELECT CASE WHEN t.city IS NOT NULL THEN c.city ELSE 'Other' END AS city, median(depression_index) AS value,
       count(*) AS rows
FROM c LEFT JOIN t ON c.city = t.city GROUP BY 1

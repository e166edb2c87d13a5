-- City-days per mood category; beyond five categories the rest pooled as Other.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
k AS (SELECT mood_category, count(*) AS n FROM c GROUP BY mood_category),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, mood_category) AS rk FROM k)
SELECT CASE WHEN rk <= 5 THEN mood_category ELSE 'Other' END AS mood_category, CAST(sum(n) AS BIGINT) AS rows,
       sum(n) / (SELECT count(*) FROM c) AS share
FROM r GROUP BY 1

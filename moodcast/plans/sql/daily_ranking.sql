-- Per date the ten gloomiest cities.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY depression_index DESC, city) AS rank FROM c)
SELECT date, CAST(rank AS INTEGER) AS rank, city, depression_index, avg_valence, is_rainy, clouds_avg, mood_category
FROM r WHERE rank <= 10

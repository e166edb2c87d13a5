-- Index on rainy versus dry city-days.
WITH c AS (SELECT * FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL),
m AS (SELECT count(*) FILTER (WHERE is_rainy) AS n_rainy, avg(depression_index) FILTER (WHERE is_rainy) AS mean_rainy,
             stddev_samp(depression_index) FILTER (WHERE is_rainy) AS std_rainy,
             count(*) FILTER (WHERE NOT is_rainy) AS n_dry, avg(depression_index) FILTER (WHERE NOT is_rainy) AS mean_dry,
             stddev_samp(depression_index) FILTER (WHERE NOT is_rainy) AS std_dry
      FROM c)
SELECT n_rainy, mean_rainy, CASE WHEN n_rainy >= 2 THEN std_rainy END AS std_rainy, n_dry, mean_dry,
       CASE WHEN n_dry >= 2 THEN std_dry END AS std_dry,
       CASE WHEN mean_dry <> 0 THEN mean_rainy / mean_dry END AS ratio
FROM m

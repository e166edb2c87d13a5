-- Highest and lowest index.
SELECT max(depression_index) AS highest, min(depression_index) AS lowest, count(*) AS rows
FROM ({{city_mood_daily}}) WHERE depression_index IS NOT NULL

-- Index and category recomputed under the default weights (equals the flagship's).
SELECT city, date, depression_index AS index, mood_category AS category FROM ({{city_mood_daily}})

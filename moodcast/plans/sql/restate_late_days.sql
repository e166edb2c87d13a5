-- City-days whose index differs between punctual inputs and all inputs.
WITH final AS (
    {{city_mood_daily}}
), punctual AS (
    WITH all_entries AS (FROM chart_entries), all_docs AS (FROM weather_docs),
    chart_entries AS (
        SELECT * FROM all_entries
        WHERE CAST(CAST(fetched_at AS TIMESTAMPTZ) AS DATE) <= CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/', 1) AS DATE)
    ), weather_docs AS (
        SELECT * FROM all_docs WHERE CAST(CAST(fetched_at AS TIMESTAMPTZ) AS DATE) <= CAST(fetch_date AS DATE)
    )
    SELECT * FROM ({{city_mood_daily}})
)
SELECT coalesce(f.city, p.city) AS city, coalesce(f.date, p.date) AS date,
       CASE WHEN p.city IS NULL THEN 'added' WHEN f.city IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.depression_index AS first_index, f.depression_index AS final_index, f.mood_category
FROM punctual p FULL JOIN final f ON p.city = f.city AND p.date = f.date
WHERE p.city IS NULL OR f.city IS NULL OR p.depression_index IS DISTINCT FROM f.depression_index

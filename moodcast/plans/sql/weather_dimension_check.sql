-- Weather-document cities unknown to or disagreeing with the city dimension.
WITH d AS (
    SELECT w.city, count(*) AS documents, bool_or(p.city IS NULL) AS unknown,
           bool_or(w.country IS DISTINCT FROM p.country OR w.region IS DISTINCT FROM p.region
                   OR w.lat IS DISTINCT FROM p.lat OR w.lon IS DISTINCT FROM p.lon) AS mismatch
    FROM weather_docs w LEFT JOIN city_places p ON w.city = p.city GROUP BY w.city
)
SELECT city, CASE WHEN unknown THEN 'unknown_city' ELSE 'mismatch' END AS problem, documents
FROM d WHERE unknown OR mismatch

-- Rows, regions, cities and largest region per date for each layer.
WITH f AS ({{chart_rows}}),
cr AS (SELECT source, fetch_date, region, count(*) AS n FROM f GROUP BY source, fetch_date, region),
charts AS (SELECT 'charts_' || source AS dataset, fetch_date AS date, sum(n) AS rows, count(region) AS regions,
                  CAST(NULL AS BIGINT) AS cities, max(n) AS max_tracks_per_region FROM cr GROUP BY source, fetch_date),
w AS (SELECT 'weather' AS dataset, fetch_date AS date, count(*) AS rows, count(DISTINCT region) AS regions,
             count(DISTINCT city) AS cities, CAST(NULL AS BIGINT) AS max_tracks_per_region
      FROM ({{format_weather}}) GROUP BY fetch_date),
c AS (SELECT 'combined' AS dataset, date, count(*) AS rows, count(DISTINCT region) AS regions,
             count(DISTINCT city) AS cities, CAST(NULL AS BIGINT) AS max_tracks_per_region
      FROM ({{city_mood_daily}}) GROUP BY date)
SELECT dataset, date, CAST(rows AS BIGINT) AS rows, CAST(regions AS BIGINT) AS regions, CAST(cities AS BIGINT) AS cities,
       CAST(max_tracks_per_region AS BIGINT) AS max_tracks_per_region
FROM (SELECT * FROM charts UNION ALL SELECT * FROM w UNION ALL SELECT * FROM c)

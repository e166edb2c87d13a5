-- Reach of each lead artist.
WITH e AS ({{chart_rows}})
SELECT artist_id, count(*) AS entries, count(DISTINCT region) AS regions, count(DISTINCT fetch_date) AS days,
       min(position) AS best_position, count(*) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY artist_id

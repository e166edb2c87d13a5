-- Runs of consecutive chart days per Spotify track and region.
WITH e AS (SELECT region, track_id, fetch_date, min(position) AS best FROM ({{chart_rows}})
           WHERE source = 'spotify' AND track_id IS NOT NULL GROUP BY region, track_id, fetch_date),
g AS (SELECT *, fetch_date - CAST(row_number() OVER (PARTITION BY region, track_id ORDER BY fetch_date) AS INTEGER) AS k
      FROM e)
SELECT region, track_id, min(fetch_date) AS first_date, max(fetch_date) AS last_date,
       CAST(max(fetch_date) - min(fetch_date) + 1 AS INTEGER) AS days, CAST(min(best) AS INTEGER) AS best_position
FROM g GROUP BY region, track_id, k

-- Per day, the ten Spotify tracks charting in most regions.
WITH e AS (SELECT * FROM ({{chart_rows}}) WHERE source = 'spotify' AND track_id IS NOT NULL AND region <> 'global'),
t AS (SELECT fetch_date, track_id, count(DISTINCT region) AS regions, avg(position) AS mean_position
      FROM e GROUP BY fetch_date, track_id),
r AS (SELECT *, row_number() OVER (PARTITION BY fetch_date ORDER BY regions DESC, mean_position, track_id) AS rank
      FROM t)
SELECT fetch_date, CAST(rank AS INTEGER) AS rank, track_id, regions, mean_position FROM r WHERE rank <= 10

-- The ten lead artists with most entries (exact counts satisfy the error bound).
WITH e AS ({{chart_rows}}), c AS (SELECT artist_id, count(*) AS entries FROM e GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, artist_id) AS INTEGER) AS rank, artist_id, entries,
       entries / (SELECT count(*) FROM e) AS share
FROM c ORDER BY entries DESC, artist_id LIMIT 10

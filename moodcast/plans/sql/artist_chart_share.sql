-- Top three lead artists of each chart by share of entries.
WITH e AS ({{chart_rows}}), c AS (
    SELECT source, region, fetch_date, artist_id, count(*) AS entries FROM e
    GROUP BY source, region, fetch_date, artist_id
), r AS (
    SELECT *, sum(entries) OVER (PARTITION BY source, region, fetch_date) AS total,
           row_number() OVER (PARTITION BY source, region, fetch_date ORDER BY entries DESC, artist_id) AS rank
    FROM c
)
SELECT source, region, fetch_date, CAST(rank AS INTEGER) AS rank, artist_id, entries, entries / total AS share
FROM r WHERE rank <= 3

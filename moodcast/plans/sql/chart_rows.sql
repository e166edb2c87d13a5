-- Distinct chart entries with region and fetch date taken from the landed path first.
SELECT source, position, track_id, name, artists, lastfm_listeners,
       danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
       valence, tempo, duration_ms, time_signature, artist_id,
       coalesce(nullif(regexp_extract(file_path, '([^/]+)\.json$', 1), ''), region) AS region,
       coalesce(CAST(try_strptime(nullif(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/[^/]+$', 1), ''), '%Y-%m-%d') AS DATE),
                CAST(try_strptime(fetch_date, '%Y-%m-%d') AS DATE)) AS fetch_date
FROM (SELECT DISTINCT ON (file_path, position) * FROM chart_entries)

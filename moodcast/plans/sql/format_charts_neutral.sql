-- Formatted tracks, neutral cleaning (ingestion date: today).
SELECT source, region, fetch_date, position, track_id, name, artists[1] AS artist,
       coalesce(danceability, 0.5) AS danceability, coalesce(energy, 0.5) AS energy,
       key, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
       coalesce(valence, 0.5) AS valence, tempo, duration_ms, time_signature, current_date AS ingestion_date
FROM ({{chart_rows}})

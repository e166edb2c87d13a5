-- Formatted tracks, default cleaning.
SELECT source, region, fetch_date, position, track_id, name, array_to_string(artists, ',') AS artists,
       greatest(0.0, least(1.0, coalesce(danceability, 0.0))) AS danceability,
       greatest(0.0, least(1.0, coalesce(energy, 0.0))) AS energy,
       key, loudness, mode,
       greatest(0.0, least(1.0, coalesce(speechiness, 0.0))) AS speechiness,
       greatest(0.0, least(1.0, coalesce(acousticness, 0.0))) AS acousticness,
       greatest(0.0, least(1.0, coalesce(instrumentalness, 0.0))) AS instrumentalness,
       greatest(0.0, least(1.0, coalesce(liveness, 0.0))) AS liveness,
       greatest(0.0, least(1.0, coalesce(valence, 0.0))) AS valence,
       tempo, duration_ms, time_signature,
       CASE WHEN source = 'lastfm' THEN coalesce(lastfm_listeners, 0) END AS listeners
FROM ({{chart_rows}})

-- Combined city-day table (default profile, source lastfm) over the landed tables.
WITH entries AS (
    SELECT DISTINCT file_path, position, source, region, fetch_date, track_id,
           valence, energy, danceability, acousticness, tempo, loudness
    FROM chart_entries
    WHERE source = 'lastfm'
), tracks AS (
    SELECT coalesce(nullif(regexp_extract(file_path, '([^/]+)\.json$', 1), ''), region) AS region,
           coalesce(CAST(try_strptime(nullif(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/[^/]+$', 1), ''), '%Y-%m-%d') AS DATE),
                    CAST(try_strptime(fetch_date, '%Y-%m-%d') AS DATE)) AS fetch_date,
           track_id,
           greatest(0.0, least(1.0, coalesce(valence, 0.0))) AS valence,
           greatest(0.0, least(1.0, coalesce(energy, 0.0))) AS energy,
           greatest(0.0, least(1.0, coalesce(danceability, 0.0))) AS danceability,
           greatest(0.0, least(1.0, coalesce(acousticness, 0.0))) AS acousticness,
           tempo, loudness
    FROM entries
), mood AS (
    -- Exact sums in units of 1e-12, so that halves are true ties.
    SELECT region, fetch_date,
           sum(CAST(round(valence * 1e12) AS HUGEINT)) AS sv, count(valence) AS nv,
           sum(CAST(round(energy * 1e12) AS HUGEINT)) AS se, count(energy) AS ne,
           sum(CAST(round(danceability * 1e12) AS HUGEINT)) AS sd, count(danceability) AS nd,
           sum(CAST(round(acousticness * 1e12) AS HUGEINT)) AS sa, count(acousticness) AS na,
           sum(CAST(round(tempo * 1e12) AS HUGEINT)) AS st, count(tempo) AS nt,
           sum(CAST(round(loudness * 1e12) AS HUGEINT)) AS sl, count(loudness) AS nl,
           count(track_id) AS track_count
    FROM tracks GROUP BY region, fetch_date
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, fetch_date ORDER BY CAST(fetched_at AS TIMESTAMPTZ) DESC) AS rn
        FROM weather_docs) WHERE rn = 1
), days AS (
    SELECT city, country, region, lat, lon, CAST(fetch_date AS DATE) AS fetch_date, unnest(forecast_daily) AS day
    FROM latest
), own AS (
    SELECT city, country, region, lat, lon, fetch_date AS date,
           day.temp_avg AS temp_avg, day.temp_min AS temp_min, day.temp_max AS temp_max,
           day.humidity_avg AS humidity_avg, day.clouds_avg AS clouds_avg, day.wind_speed_avg AS wind_speed_avg,
           day.total_rain_3h AS total_rain_3h, day.is_rainy AS is_rainy
    FROM days WHERE CAST(day.date AS DATE) = fetch_date
), scored AS (
    SELECT w.*, m.*,
           (1.0 - CAST(m.sv AS DOUBLE) / 1e12 / m.nv) * (1.0 + CASE WHEN w.is_rainy THEN 0.3 ELSE 0.0 END
                          + w.clouds_avg / 100.0 * 0.2 + w.humidity_avg / 100.0 * 0.1) AS cdi
    FROM mood m JOIN own w ON m.region = w.region AND m.fetch_date = w.date
)
SELECT city, country, region, date, lat, lon, temp_avg, temp_min, temp_max, humidity_avg, clouds_avg,
       wind_speed_avg, total_rain_3h, is_rainy,
       sign(sv) * ((abs(sv) // (nv * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sv) % (nv * 100000000::HUGEINT)) > (nv * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sv) % (nv * 100000000::HUGEINT)) = (nv * 100000000::HUGEINT) AND (abs(sv) // (nv * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_valence,
       sign(se) * ((abs(se) // (ne * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(se) % (ne * 100000000::HUGEINT)) > (ne * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(se) % (ne * 100000000::HUGEINT)) = (ne * 100000000::HUGEINT) AND (abs(se) // (ne * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_energy,
       sign(sd) * ((abs(sd) // (nd * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sd) % (nd * 100000000::HUGEINT)) > (nd * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sd) % (nd * 100000000::HUGEINT)) = (nd * 100000000::HUGEINT) AND (abs(sd) // (nd * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_danceability,
       sign(sa) * ((abs(sa) // (na * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sa) % (na * 100000000::HUGEINT)) > (na * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sa) % (na * 100000000::HUGEINT)) = (na * 100000000::HUGEINT) AND (abs(sa) // (na * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_acousticness,
       sign(st) * ((abs(st) // (nt * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(st) % (nt * 100000000::HUGEINT)) > (nt * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(st) % (nt * 100000000::HUGEINT)) = (nt * 100000000::HUGEINT) AND (abs(st) // (nt * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_tempo,
       sign(sl) * ((abs(sl) // (nl * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sl) % (nl * 100000000::HUGEINT)) > (nl * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sl) % (nl * 100000000::HUGEINT)) = (nl * 100000000::HUGEINT) AND (abs(sl) // (nl * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_loudness,
       track_count, round_even(cdi * 1e4, 0) / 1e4 AS depression_index,
       CASE WHEN cdi IS NULL THEN NULL WHEN cdi <= 0.3 THEN 'Happy & Sunny'
            WHEN cdi <= 0.6 THEN 'Slightly Melancholic' WHEN cdi <= 0.9 THEN 'Moderately Sad'
            WHEN cdi <= 1.2 THEN 'Quite Depressed' ELSE 'Deeply Depressed' END AS mood_category,
       current_date AS computation_date, 'lastfm' AS source
FROM scored

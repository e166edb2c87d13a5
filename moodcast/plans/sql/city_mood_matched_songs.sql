-- Last.fm city-days scored with the mean valence that each charted song has on Spotify.
WITH entries AS (
    SELECT DISTINCT file_path, position, source, lower(trim(name)) AS title, lower(trim(artists[1])) AS artist, valence
    FROM chart_entries
), songs AS (
    SELECT title, artist, avg(greatest(0.0, least(1.0, valence))) AS valence
    FROM entries WHERE source = 'spotify' AND valence IS NOT NULL GROUP BY ALL
), mood AS (
    SELECT regexp_extract(file_path, '([^/]+)\.json$', 1) AS region,
           CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS date,
           count(*) AS tracks, count(s.valence) AS matched,
           CAST(sum(CAST(s.valence AS DECIMAL(18, 12))) AS DOUBLE) / nullif(count(s.valence), 0) AS valence
    FROM entries e LEFT JOIN songs s ON e.title = s.title AND e.artist = s.artist
    WHERE source = 'lastfm' GROUP BY ALL
), latest AS (
    SELECT * FROM weather_docs
    QUALIFY row_number() OVER (PARTITION BY city, fetch_date ORDER BY CAST(fetched_at AS TIMESTAMPTZ) DESC) = 1
), days AS (
    SELECT city, region, CAST(fetch_date AS DATE) AS date, unnest(forecast_daily) AS day FROM latest
), scored AS (
    SELECT city, region, date, tracks, matched, valence,
           (1.0 - valence) * (1.0 + CASE WHEN day.is_rainy THEN 0.3 ELSE 0.0 END
                              + day.clouds_avg / 100.0 * 0.2 + day.humidity_avg / 100.0 * 0.1) AS cdi
    FROM days JOIN mood USING (region, date) WHERE CAST(day.date AS DATE) = date
)
SELECT city, region, date, tracks, matched, round_even(valence * 1e4, 0) / 1e4 AS avg_valence,
       round_even(cdi * 1e4, 0) / 1e4 AS depression_index,
       CASE WHEN cdi IS NULL THEN NULL WHEN cdi <= 0.3 THEN 'Happy & Sunny'
            WHEN cdi <= 0.6 THEN 'Slightly Melancholic' WHEN cdi <= 0.9 THEN 'Moderately Sad'
            WHEN cdi <= 1.2 THEN 'Quite Depressed' ELSE 'Deeply Depressed' END AS mood_category
FROM scored

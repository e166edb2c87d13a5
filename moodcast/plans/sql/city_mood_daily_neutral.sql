-- City-day index under neutral imputation (0.5 for missing valence, energy, danceability) and lower-inclusive bins.
WITH t AS (
    SELECT region, fetch_date, track_id, coalesce(valence, 0.5) AS valence, coalesce(energy, 0.5) AS energy,
           coalesce(danceability, 0.5) AS danceability
    FROM ({{chart_rows}}) WHERE source = 'lastfm'
), mood AS (
    SELECT region, fetch_date,
           sum(CAST(round(valence * 1e12) AS HUGEINT)) AS sv, count(valence) AS nv,
           sum(CAST(round(energy * 1e12) AS HUGEINT)) AS se, count(energy) AS ne,
           sum(CAST(round(danceability * 1e12) AS HUGEINT)) AS sd, count(danceability) AS nd,
           count(track_id) AS track_count
    FROM t GROUP BY region, fetch_date
), own AS (
    SELECT city, region, weather_date AS date, clouds_avg, humidity_avg, is_rainy
    FROM ({{format_weather}}) WHERE weather_date = fetch_date
), scored AS (
    SELECT o.city, o.region, o.date, m.*,
           (1.0 - CAST(m.sv AS DOUBLE) / 1e12 / m.nv) * (1.0 + CASE WHEN o.is_rainy THEN 0.3 ELSE 0.0 END
               + o.clouds_avg / 100.0 * 0.2 + o.humidity_avg / 100.0 * 0.1) AS cdi
    FROM mood m JOIN own o ON m.region = o.region AND m.fetch_date = o.date
)
SELECT city, region, date,
       sign(sv) * ((abs(sv) // (nv * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sv) % (nv * 100000000::HUGEINT)) > (nv * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sv) % (nv * 100000000::HUGEINT)) = (nv * 100000000::HUGEINT) AND (abs(sv) // (nv * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_valence,
       sign(se) * ((abs(se) // (ne * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(se) % (ne * 100000000::HUGEINT)) > (ne * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(se) % (ne * 100000000::HUGEINT)) = (ne * 100000000::HUGEINT) AND (abs(se) // (ne * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_energy,
       sign(sd) * ((abs(sd) // (nd * 100000000::HUGEINT)) + CASE WHEN 2 * (abs(sd) % (nd * 100000000::HUGEINT)) > (nd * 100000000::HUGEINT) THEN 1 WHEN 2 * (abs(sd) % (nd * 100000000::HUGEINT)) = (nd * 100000000::HUGEINT) AND (abs(sd) // (nd * 100000000::HUGEINT)) % 2 = 1 THEN 1 ELSE 0 END) / 1e4 AS avg_danceability,
       track_count, round_even(cdi * 1e4, 0) / 1e4 AS depression_index,
       CASE WHEN cdi IS NULL THEN NULL WHEN cdi < 0.3 THEN 'Happy & Sunny' WHEN cdi < 0.6 THEN 'Slightly Melancholic'
            WHEN cdi < 0.9 THEN 'Moderately Sad' WHEN cdi < 1.2 THEN 'Quite Depressed' ELSE 'Deeply Depressed' END AS mood_category,
       'lastfm' AS source
FROM scored

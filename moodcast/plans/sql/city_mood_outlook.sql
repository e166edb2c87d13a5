-- Expected index of the days ahead: the fetch date's chart valence under the forecast weather.
WITH tracks AS (
    SELECT DISTINCT file_path, position, greatest(0.0, least(1.0, coalesce(valence, 0.0))) AS valence
    FROM chart_entries WHERE source = 'lastfm'
), mood AS (
    SELECT regexp_extract(file_path, '([^/]+)\.json$', 1) AS region,
           CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS fetch_date,
           CAST(sum(CAST(valence AS DECIMAL(18, 12))) AS DOUBLE) / count(*) AS valence
    FROM tracks GROUP BY ALL
), latest AS (
    SELECT * FROM weather_docs
    QUALIFY row_number() OVER (PARTITION BY city, fetch_date ORDER BY CAST(fetched_at AS TIMESTAMPTZ) DESC) = 1
), days AS (
    SELECT city, region, CAST(fetch_date AS DATE) AS fetch_date, unnest(forecast_daily) AS day FROM latest
), scored AS (
    SELECT city, fetch_date, CAST(day.date AS DATE) AS date,
           (1.0 - valence) * (1.0 + CASE WHEN day.is_rainy THEN 0.3 ELSE 0.0 END
                              + day.clouds_avg / 100.0 * 0.2 + day.humidity_avg / 100.0 * 0.1) AS cdi
    FROM days JOIN mood USING (region, fetch_date)
), own AS (
    SELECT city, date, round_even(cdi * 1e4, 0) / 1e4 AS index FROM scored WHERE date = fetch_date
)
SELECT s.city, s.fetch_date, s.date, CAST(s.date - s.fetch_date AS INTEGER) AS lead,
       round_even(s.cdi * 1e4, 0) / 1e4 AS expected_index,
       CASE WHEN cdi IS NULL THEN NULL WHEN cdi <= 0.3 THEN 'Happy & Sunny'
            WHEN cdi <= 0.6 THEN 'Slightly Melancholic' WHEN cdi <= 0.9 THEN 'Moderately Sad'
            WHEN cdi <= 1.2 THEN 'Quite Depressed' ELSE 'Deeply Depressed' END AS expected_category,
       today.index AS today_index, actual.index AS actual_index
FROM scored s
LEFT JOIN own today ON today.city = s.city AND today.date = s.fetch_date
LEFT JOIN own actual ON actual.city = s.city AND actual.date = s.date
WHERE s.date > s.fetch_date
